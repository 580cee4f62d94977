-- uses: stage_stop_times
WITH calls AS (
    SELECT *, seconds[1] AS arrives, seconds[2] AS leaves
    FROM (
        SELECT *, [
            try_cast(p[1] AS BIGINT) * 3600 + try_cast(p[2] AS BIGINT) * 60 + try_cast(p[3] AS BIGINT)
            FOR p IN [string_split(arrival_time, ':'), string_split(departure_time, ':')]
        ] AS seconds
        FROM stage_stop_times
    )
), departures AS (
    SELECT trip_id, stop_sequence, max(leaves) AS left_previous FROM calls GROUP BY ALL
)
SELECT
    c.trip_id, c.stop_sequence, stop_id, arrival_time, departure_time,
    CASE
        WHEN arrives + leaves IS NULL THEN 'unreadable'
        WHEN leaves < arrives THEN 'leaves_before_arriving'
        WHEN arrives < left_previous THEN 'goes_backward'
    END AS fault
FROM calls c ASOF LEFT JOIN departures d ON c.trip_id = d.trip_id AND c.stop_sequence > d.stop_sequence
WHERE fault IS NOT NULL
