-- uses: fact_full_refresh
SELECT
    realtime_trip_id, stop_id, ingested_at_utc,
    count(*) AS fact_rows,
    update_rows,
    count(DISTINCT static_trip_id) AS static_trips,
    count(DISTINCT scheduled_arrival_utc) AS scheduled_times,
    count(DISTINCT predicted_delay_seconds) AS distinct_delays
FROM fact_full_refresh
JOIN (SELECT trip_id AS realtime_trip_id, stop_id, ingested_at_utc, count(*) AS update_rows FROM rt_stop_updates GROUP BY ALL)
    USING (realtime_trip_id, stop_id, ingested_at_utc)
GROUP BY ALL
HAVING fact_rows > 1
