-- uses: realtime_trips, variant_active_trips
SELECT a.schedule_source, r.*, a.trip_id AS static_trip_id, a.service_id
FROM realtime_trips r
JOIN variant_active_trips a
    ON a.service_date = r.start_date AND a.route_id = r.route_id AND ends_with(a.trip_id, r.trip_id)
