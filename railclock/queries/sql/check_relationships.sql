-- uses: stage_routes, stage_stops, stage_trips, stage_stop_times, stage_stop_updates
SELECT
    *,
    count(*) AS row_count,
    if(model = 'stage_stop_updates' AND column_name = 'stop_id', 'warn', 'error') AS severity
FROM (
    SELECT 'stage_trips', 'route_id', route_id FROM stage_trips ANTI JOIN stage_routes USING (route_id)
    UNION ALL
    SELECT 'stage_stop_updates', 'route_id', route_id FROM stage_stop_updates ANTI JOIN stage_routes USING (route_id)
    UNION ALL
    SELECT 'stage_stop_times', 'stop_id', stop_id FROM stage_stop_times ANTI JOIN stage_stops USING (stop_id)
    UNION ALL
    SELECT 'stage_stop_updates', 'stop_id', stop_id FROM stage_stop_updates ANTI JOIN stage_stops USING (stop_id)
    UNION ALL
    SELECT 'stage_stop_times', 'trip_id', trip_id FROM stage_stop_times ANTI JOIN stage_trips USING (trip_id)
) orphans(model, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
