-- uses: stage_stop_updates
WITH readings AS (
    SELECT trip_id, start_date, stop_id, ingested_at_utc, min(arrival_time) AS arrival_time
    FROM stage_stop_updates u
    WHERE start_date IS NOT NULL AND u.arrival_time IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, lag(arrival_time) OVER (PARTITION BY trip_id, start_date, stop_id ORDER BY ingested_at_utc) AS previous
    FROM readings
), numbered AS (
    SELECT
        *,
        count_if(arrival_time IS DISTINCT FROM previous) OVER in_order::INTEGER AS revision,
        lead(ingested_at_utc) OVER in_order AS next_capture
    FROM marked
    WINDOW in_order AS (PARTITION BY trip_id, start_date, stop_id ORDER BY ingested_at_utc)
)
SELECT
    trip_id, start_date, stop_id, revision, arrival_time,
    min(ingested_at_utc) AS valid_from,
    arg_max_null(next_capture, ingested_at_utc) AS valid_to,
    count(*) AS captures
FROM numbered
GROUP BY ALL
