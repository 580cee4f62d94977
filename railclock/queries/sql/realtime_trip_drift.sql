-- uses: stage_stop_updates
SELECT
    trip_id, start_date,
    count(DISTINCT start_time) AS start_time_count,
    count(DISTINCT route_id) AS route_count,
    first(start_time ORDER BY ingested_at_utc, start_time) AS first_start_time,
    first(start_time ORDER BY ingested_at_utc DESC, start_time) AS last_start_time
FROM stage_stop_updates
GROUP BY trip_id, start_date
HAVING start_time_count > 1 OR route_count > 1
