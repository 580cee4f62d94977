-- uses: stage_routes, stage_stops, stage_trips, stage_calendar, route_scope_seed
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stage_routes', 'route_id', route_id FROM stage_routes
    UNION ALL SELECT 'stage_stops', 'stop_id', stop_id FROM stage_stops
    UNION ALL SELECT 'stage_trips', 'trip_id', trip_id FROM stage_trips
    UNION ALL SELECT 'stage_calendar', 'service_id', service_id FROM stage_calendar
    UNION ALL SELECT 'route_scope_seed', 'route_id', route_id FROM route_scope_seed
) ids(model, column_name, repeated_value)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
