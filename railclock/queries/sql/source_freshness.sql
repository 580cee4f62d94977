SELECT
    feed_id,
    max(ingested_at_utc) AS latest_ingested_at,
    (epoch(TIMESTAMPTZ '2026-11-04 22:03:00+00') - floor(epoch(max(ingested_at_utc))))::BIGINT AS age_seconds,
    CASE WHEN age_seconds > 1800 THEN 'error' WHEN age_seconds > 900 THEN 'warn' ELSE 'pass' END AS status
FROM rt_stop_updates
GROUP BY feed_id
