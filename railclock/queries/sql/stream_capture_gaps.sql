SELECT
    feed_id, to_timestamp(second) AS gap_start, to_timestamp(next_second) AS gap_end,
    (next_second - second)::BIGINT AS gap_seconds,
    if(gap_seconds > 1800, 'error', 'warn') AS status
FROM (
    SELECT *, lead(second) OVER (PARTITION BY feed_id ORDER BY second) AS next_second
    FROM (SELECT DISTINCT feed_id, floor(epoch(ingested_at_utc)) AS second FROM rt_stop_updates)
)
WHERE gap_seconds > 900
