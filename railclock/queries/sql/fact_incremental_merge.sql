-- uses: fact_before_change, incremental_lookback
WITH second_merge AS (
    FROM incremental_lookback
    QUALIFY count(*) OVER (PARTITION BY realtime_trip_id, stop_id, ingested_at_utc) = 1
)
SELECT *, 'kept' AS merge_action FROM fact_before_change ANTI JOIN second_merge USING (realtime_trip_id, stop_id, ingested_at_utc)
UNION ALL
SELECT *, 'updated' FROM second_merge SEMI JOIN fact_before_change USING (realtime_trip_id, stop_id, ingested_at_utc)
UNION ALL
SELECT *, 'inserted' FROM second_merge ANTI JOIN fact_before_change USING (realtime_trip_id, stop_id, ingested_at_utc)
