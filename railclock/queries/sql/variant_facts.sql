-- uses: variant_matches, variant_instants
-- Left to itself, DuckDB would first pair all updates and stop times of a stop.
WITH matched AS MATERIALIZED (
    SELECT
        m.schedule_source, u.route_id = m.route_id AS own_route,
        trip_id AS realtime_trip_id, m.static_trip_id, start_date AS realtime_trip_start_date,
        u.stop_id, m.route_id, u.ingested_at_utc, u.arrival_time AS predicted_arrival_time
    FROM stage_stop_updates u JOIN variant_matches m USING (trip_id, start_date)
)
SELECT
    u.*, i.scheduled_arrival_utc,
    (epoch(u.predicted_arrival_time) - epoch(i.scheduled_arrival_utc))::BIGINT AS predicted_delay_seconds
FROM matched u
JOIN variant_stop_times t
    ON t.schedule_source = u.schedule_source AND t.trip_id = u.static_trip_id AND t.stop_id = u.stop_id
LEFT JOIN variant_instants i
    ON i.service_date = u.realtime_trip_start_date AND i.arrival_seconds = t.arrival_seconds
