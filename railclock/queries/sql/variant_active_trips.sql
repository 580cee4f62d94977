-- uses: variant_service_days
SELECT schedule_source, service_date, trip_id, route_id, service_id
FROM gtfs_trips JOIN variant_service_days USING (schedule_source, service_id)
WHERE active
