-- uses: fact_full_refresh
SELECT
    realtime_trip_id, realtime_trip_start_date, stop_id, route_id, ingested_at_utc,
    predicted_delay_seconds, median_seconds,
    median(abs(predicted_delay_seconds - median_seconds)) OVER (PARTITION BY route_id, hour) AS spread_seconds
FROM (
    SELECT
        *,
        floor(epoch(scheduled_arrival_utc) / 3600) AS hour,
        median(predicted_delay_seconds) OVER (PARTITION BY route_id, hour) AS median_seconds
    FROM fact_full_refresh
    WHERE predicted_delay_seconds IS NOT NULL
)
QUALIFY abs(predicted_delay_seconds - median_seconds) > 10 * greatest(spread_seconds, 60)
