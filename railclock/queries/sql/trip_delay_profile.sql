-- uses: latest_prediction
SELECT
    realtime_trip_id, realtime_trip_start_date,
    first(route_id ORDER BY scheduled_arrival_utc, stop_id) AS route_id,
    count(*) AS stop_count,
    first(predicted_delay_seconds ORDER BY scheduled_arrival_utc, stop_id) AS first_delay_seconds,
    last(predicted_delay_seconds ORDER BY scheduled_arrival_utc, stop_id) AS last_delay_seconds,
    max(predicted_delay_seconds) AS max_delay_seconds,
    first(stop_id ORDER BY scheduled_arrival_utc, stop_id) FILTER (predicted_delay_seconds > 60) AS first_late_stop_id,
    max_delay_seconds > 60 AND last_delay_seconds <= 60 AS recovered
FROM latest_prediction
GROUP BY realtime_trip_id, realtime_trip_start_date
