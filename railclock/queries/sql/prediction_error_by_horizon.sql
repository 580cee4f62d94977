-- uses: latest_prediction
WITH pairs AS (
    SELECT
        u.route_id,
        epoch(u.predicted_arrival_time) - floor(epoch(u.ingested_at_utc)) AS ahead,
        epoch(u.predicted_arrival_time) - epoch(l.predicted_arrival_time) AS miss
    FROM usable_predictions u
    JOIN latest_prediction l USING (realtime_trip_id, realtime_trip_start_date, stop_id)
    WHERE u.ingested_at_utc < l.ingested_at_utc
)
SELECT
    route_id,
    greatest(floor(ahead / 300) * 5, 0)::BIGINT AS horizon_minutes,
    count(*) AS prediction_count,
    avg(miss) AS mean_error_seconds,
    avg(abs(miss)) AS mean_abs_error_seconds,
    count_if(abs(miss) <= 60) / count(*) AS share_within_tolerance
FROM pairs
GROUP BY ALL
