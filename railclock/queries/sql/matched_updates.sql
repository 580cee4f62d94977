-- uses: variant_matches
SELECT
    trip_id AS realtime_trip_id, start_date AS realtime_trip_start_date, u.stop_id, u.ingested_at_utc,
    u.arrival_time AS predicted_arrival_time, m.static_trip_id, m.route_id, m.service_id
FROM stage_stop_updates u JOIN variant_matches m USING (trip_id, start_date)
WHERE m.schedule_source = 'supplemented'
