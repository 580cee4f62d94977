-- uses: route_delay_summary
WITH late AS (
    SELECT *, epoch(predicted_arrival_hour_ts_ny) AS second
    FROM route_delay_summary
    WHERE median_predicted_delay_seconds > 60
), openings AS (
    SELECT route_id, second AS opening
    FROM late l ANTI JOIN late p ON p.route_id = l.route_id AND p.second = l.second - 3600
)
SELECT
    late.route_id,
    to_timestamp(opening) AS episode_start,
    to_timestamp(max(second) + 3600) AS episode_end,
    count(*) AS late_hours,
    sum(prediction_count)::BIGINT AS prediction_count,
    max(median_predicted_delay_seconds) AS peak_median_seconds
FROM late ASOF JOIN openings ON late.route_id = openings.route_id AND second >= opening
GROUP BY ALL
