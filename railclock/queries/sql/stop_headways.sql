-- uses: latest_prediction
WITH gaps AS (
    SELECT
        route_id, stop_id, realtime_trip_start_date,
        epoch(predicted_arrival_time)
            - lag(epoch(predicted_arrival_time)) OVER (platform ORDER BY predicted_arrival_time) AS predicted,
        epoch(scheduled_arrival_utc)
            - lag(epoch(scheduled_arrival_utc)) OVER (platform ORDER BY scheduled_arrival_utc) AS scheduled
    FROM latest_prediction
    WINDOW platform AS (PARTITION BY route_id, stop_id, realtime_trip_start_date)
)
SELECT
    route_id, stop_id, realtime_trip_start_date,
    count(*) AS trains,
    avg(predicted) AS mean_headway_seconds,
    max(predicted)::BIGINT AS max_headway_seconds,
    sum(predicted * predicted) / nullif(2 * sum(predicted), 0) AS predicted_wait_seconds,
    sum(scheduled * scheduled) / nullif(2 * sum(scheduled), 0) AS scheduled_wait_seconds
FROM gaps
GROUP BY ALL
HAVING trains > 1
