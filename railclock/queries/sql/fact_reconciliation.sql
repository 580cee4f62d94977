-- uses: fact_incremental_merge
SELECT
    route_id, realtime_trip_start_date,
    coalesce(r.n, 0) AS recomputed_rows, coalesce(s.n, 0) AS stored_rows, recomputed_rows - stored_rows AS gap
FROM (SELECT route_id, realtime_trip_start_date, count(*) AS n FROM fact_full_refresh GROUP BY ALL) r
FULL JOIN (SELECT route_id, realtime_trip_start_date, count(*) AS n FROM fact_incremental_merge GROUP BY ALL) s
    USING (route_id, realtime_trip_start_date)
