SELECT trip_id, stop_id, ingested_at_utc, count(*) AS row_count
FROM rt_stop_updates
GROUP BY ALL
HAVING row_count > 1
