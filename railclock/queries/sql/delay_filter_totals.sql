-- uses: scoped_delays
SELECT
    grouping(route_id) = 1 AS all_routes,
    grouping(predicted_arrival_date_ny) = 1 AS all_dates,
    grouping(predicted_arrival_hour_ny) = 1 AS all_hours,
    route_id, predicted_arrival_date_ny, predicted_arrival_hour_ny,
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
FROM scoped_delays
GROUP BY CUBE (route_id, predicted_arrival_date_ny, predicted_arrival_hour_ny)
HAVING count(*) > 0
