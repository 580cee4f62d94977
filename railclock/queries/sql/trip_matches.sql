-- uses: variant_matches
SELECT
    trip_id AS realtime_trip_id, static_trip_id, start_date AS realtime_trip_start_date, route_id, service_id,
    if(static_trip_id IS NULL, 'unmatched', 'matched') AS match_status
FROM realtime_trips
LEFT JOIN (FROM variant_matches WHERE schedule_source = 'supplemented') USING (trip_id, start_date, route_id)
