-- uses: variant_facts
WITH earlier AS (
    FROM stage_stop_updates WHERE ingested_at_utc < TIMESTAMPTZ '2026-11-03 22:00:00+00'
)
SELECT * EXCLUDE (schedule_source, own_route)
FROM variant_facts f
SEMI JOIN earlier e
    ON e.trip_id = f.realtime_trip_id AND e.start_date = f.realtime_trip_start_date AND e.route_id = f.route_id
WHERE schedule_source = 'regular' AND ingested_at_utc <= (SELECT max(ingested_at_utc) FROM earlier)
QUALIFY count(*) OVER (PARTITION BY realtime_trip_id, stop_id, ingested_at_utc) = 1
