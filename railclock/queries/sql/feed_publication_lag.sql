SELECT
    feed_id,
    to_timestamp(second // 3600 * 3600) AS hour_start,
    count(*) AS captures,
    median(second - published) AS median_lag_seconds,
    max(second - published) AS max_lag_seconds,
    coalesce(max_lag_seconds > 300, false) AS stalled
FROM (
    SELECT DISTINCT
        feed_id, ingested_at_utc,
        floor(epoch(ingested_at_utc))::BIGINT AS second,
        if(feed_generated_at_epoch BETWEEN -62135596800 AND 253402300799, nullif(feed_generated_at_epoch, 0), NULL)
            AS published
    FROM rt_stop_updates
)
GROUP BY feed_id, hour_start
