-- uses: fact_incremental_merge
WITH stale AS (
    SELECT * EXCLUDE (merge_action) FROM fact_incremental_merge
), differing AS (
    (FROM stale EXCEPT ALL FROM fact_full_refresh) UNION ALL (FROM fact_full_refresh EXCEPT ALL FROM stale)
), old AS (
    SELECT realtime_trip_id, stop_id, ingested_at_utc, count(*) AS n, min(predicted_delay_seconds) AS delay
    FROM stale GROUP BY ALL
), new AS (
    SELECT realtime_trip_id, stop_id, ingested_at_utc, count(*) AS n, min(predicted_delay_seconds) AS delay
    FROM fact_full_refresh GROUP BY ALL
)
SELECT
    realtime_trip_id, stop_id, ingested_at_utc,
    CASE WHEN old.n IS NULL THEN 'added' WHEN new.n IS NULL THEN 'lost' ELSE 'changed' END AS change_type,
    coalesce(old.n, 0) AS rows_before, coalesce(new.n, 0) AS rows_after,
    old.delay AS delay_before, new.delay AS delay_after
FROM (SELECT DISTINCT realtime_trip_id, stop_id, ingested_at_utc FROM differing)
LEFT JOIN old USING (realtime_trip_id, stop_id, ingested_at_utc)
LEFT JOIN new USING (realtime_trip_id, stop_id, ingested_at_utc)
