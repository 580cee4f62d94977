-- uses: stop_route_delay_summary
WITH totals AS (
    SELECT
        stop_id, route_id,
        sum(prediction_count)::BIGINT AS prediction_count,
        sum((avg_predicted_delay_seconds * 100)::HUGEINT * prediction_count) AS hundredths
    FROM stop_route_delay_summary
    GROUP BY ALL
), means AS (
    SELECT
        * EXCLUDE (hundredths),
        (sign(hundredths) * ((2 * abs(hundredths) + prediction_count) // nullif(2 * prediction_count, 0))
            * 0.01)::DECIMAL(37, 2) AS avg_predicted_delay_seconds
    FROM totals
)
SELECT
    row_number() OVER (ORDER BY avg_predicted_delay_seconds DESC NULLS LAST, stop_id, route_id)::INTEGER AS delay_rank,
    *
FROM means
QUALIFY delay_rank <= 10
