-- uses: latest_prediction
SELECT
    route_id, from_stop_id, to_stop_id,
    count(*) AS traversals,
    sum(gain)::BIGINT AS total_gain_seconds,
    sum(gain) / count(*) AS mean_gain_seconds,
    median(gain) AS median_gain_seconds
FROM (
    SELECT
        route_id, lag(stop_id) OVER trip AS from_stop_id, stop_id AS to_stop_id,
        predicted_delay_seconds - lag(predicted_delay_seconds) OVER trip AS gain
    FROM latest_prediction
    WINDOW trip AS (PARTITION BY realtime_trip_id, realtime_trip_start_date ORDER BY scheduled_arrival_utc, stop_id)
)
WHERE from_stop_id IS NOT NULL
GROUP BY ALL
