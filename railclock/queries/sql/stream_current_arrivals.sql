-- uses: stage_stop_updates
SELECT
    trip_id, start_date, stop_id, route_id, ingested_at_utc, arrival_time,
    min(ingested_at_utc) OVER same_call AS first_seen_at
FROM stage_stop_updates
WHERE start_date IS NOT NULL AND epoch(arrival_time) != 0
WINDOW same_call AS (PARTITION BY trip_id, start_date, stop_id)
QUALIFY row_number() OVER (same_call ORDER BY ingested_at_utc DESC, arrival_time, route_id) = 1
