-- uses: stream_fact_refresh
WITH readings AS (
    SELECT realtime_trip_id, realtime_trip_start_date, ingested_at_utc, max(predicted_delay_seconds) AS delay_seconds
    FROM stream_fact_refresh
    WHERE predicted_delay_seconds IS NOT NULL
    GROUP BY ALL
), streaks AS (
    SELECT
        realtime_trip_id, realtime_trip_start_date,
        lag(ingested_at_utc, 2) OVER trip AS late_since, ingested_at_utc AS alerted_at, delay_seconds
    FROM readings
    WINDOW trip AS (PARTITION BY realtime_trip_id, realtime_trip_start_date ORDER BY ingested_at_utc)
    QUALIFY delay_seconds > 60 AND lag(delay_seconds) OVER trip > 60 AND lag(delay_seconds, 2) OVER trip > 60
)
SELECT * FROM streaks
QUALIFY alerted_at = min(alerted_at) OVER (PARTITION BY realtime_trip_id, realtime_trip_start_date)
