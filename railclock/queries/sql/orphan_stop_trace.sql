-- uses: stage_stop_times, fact_full_refresh
SELECT
    *,
    (SELECT count(*) FROM stage_stop_times t WHERE t.stop_id = o.stop_id) AS stop_time_rows,
    (SELECT count(*) FROM fact_full_refresh f WHERE f.stop_id = o.stop_id) AS fact_rows
FROM (SELECT stop_id, count(*) AS update_rows FROM rt_stop_updates ANTI JOIN gtfs_stops USING (stop_id) GROUP BY ALL) o
