-- uses: route_delay_summary
SELECT
    s.route_id, s.predicted_arrival_hour_ts_ny,
    row_number() OVER (PARTITION BY s.route_id ORDER BY s.predicted_arrival_hour_ts_ny)::INTEGER AS point_number,
    s.prediction_count, s.avg_predicted_delay_seconds,
    (s.avg_predicted_delay_seconds - p.avg_predicted_delay_seconds)::DECIMAL(37, 2) AS change_seconds
FROM route_delay_summary s
LEFT JOIN route_delay_summary p
    ON p.route_id = s.route_id AND epoch(p.predicted_arrival_hour_ts_ny) = epoch(s.predicted_arrival_hour_ts_ny) - 3600
WHERE s.predicted_arrival_hour_ts_ny IS NOT NULL
