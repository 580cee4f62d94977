-- uses: stop_delay_summary, stage_stop_times
WITH RECURSIVE late AS (
    SELECT predicted_arrival_date_ny AS day, predicted_arrival_hour_ny AS hour, stop_id
    FROM stop_delay_summary
    WHERE median_predicted_delay_seconds > 60
), hops AS (
    SELECT stop_id AS here, lead(stop_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence, stop_id) AS there
    FROM stage_stop_times
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
), neighbours AS (
    FROM hops UNION SELECT there, here FROM hops
), reach AS (
    SELECT *, stop_id AS reached FROM late
    UNION
    SELECT r.day, r.hour, r.stop_id, there
    FROM reach r
    JOIN neighbours ON here = reached
    JOIN late l ON l.day = r.day AND l.hour = r.hour AND l.stop_id = there
)
SELECT
    day AS predicted_arrival_date_ny, hour AS predicted_arrival_hour_ny, stop_id,
    min(reached) AS cluster_stop_id, count(*) AS cluster_size
FROM reach
GROUP BY ALL
