-- uses: scoped_delays, stage_trips
SELECT
    route_id, direction_id, weekday_name, predicted_arrival_hour_ny,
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
        *,
        (SELECT min(t.direction_id) FROM stage_trips t WHERE t.trip_id = static_trip_id) AS direction_id,
        strftime(predicted_arrival_date_ny, '%a') AS weekday_name
    FROM scoped_delays
    WHERE epoch(predicted_arrival_time) != 0
)
GROUP BY route_id, direction_id, weekday_name, predicted_arrival_hour_ny
