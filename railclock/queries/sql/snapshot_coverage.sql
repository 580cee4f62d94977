WITH captured AS (
    SELECT *, floor(epoch(ingested_at_utc) / 3600)::BIGINT AS hour FROM rt_stop_updates
), grid AS (
    FROM (SELECT DISTINCT feed_id FROM captured), (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM captured)
)
SELECT
    feed_id, to_timestamp(hour * 3600) AS hour_start,
    count(DISTINCT feed_generated_at_epoch) AS snapshots,
    count(ingested_at_utc) AS update_rows,
    snapshots >= 12 AS complete
FROM grid LEFT JOIN captured USING (feed_id, hour)
GROUP BY feed_id, hour
