-- uses: fact_full_refresh
SELECT
    route_id,
    timezone('America/New_York', hour_start)::DATE AS predicted_arrival_date_ny,
    hour(timezone('America/New_York', hour_start))::INTEGER AS predicted_arrival_hour_ny,
    hour_start AS predicted_arrival_hour_ts_ny,
    count(delay) AS prediction_count,
    (sign(sum(delay)) * ((200 * abs(sum(delay)) + prediction_count) // nullif(2 * prediction_count, 0))
        * 0.01)::DECIMAL(37, 2) AS avg_predicted_delay_seconds,
    median(delay)::DECIMAL(22, 2) AS median_predicted_delay_seconds,
    ((20000 * count_if(delay > 60) + prediction_count) // nullif(2 * prediction_count, 0)
        * 0.01)::DECIMAL(23, 2) AS pct_predicted_late,
    ((20000 * count_if(delay < -60) + prediction_count) // nullif(2 * prediction_count, 0)
        * 0.01)::DECIMAL(23, 2) AS pct_predicted_early,
    ((20000 * count_if(abs(delay) <= 60) + prediction_count) // nullif(2 * prediction_count, 0)
        * 0.01)::DECIMAL(23, 2) AS pct_roughly_on_time
FROM (
    SELECT
        route_id,
        timezone('America/New_York', predicted_arrival_time) AS wall_clock,
        predicted_arrival_time - (wall_clock - date_trunc('hour', wall_clock)) AS hour_start,
        predicted_delay_seconds AS delay
    FROM fact_full_refresh SEMI JOIN route_scope USING (route_id)
)
GROUP BY route_id, hour_start
