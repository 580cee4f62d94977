-- uses: stage_routes, stage_stops, stage_trips, stage_stop_times, stage_calendar, stage_calendar_dates
SELECT table_name, schedule_source, loaded_at_utc, count(*) AS row_count
FROM (
    SELECT 'routes' AS table_name, 'regular' AS schedule_source, loaded_at_utc FROM stage_routes
    UNION ALL SELECT 'stops', 'regular', loaded_at_utc FROM stage_stops
    UNION ALL SELECT 'trips', 'supplemented', loaded_at_utc FROM stage_trips
    UNION ALL SELECT 'stop_times', 'supplemented', loaded_at_utc FROM stage_stop_times
    UNION ALL SELECT 'calendar', 'supplemented', loaded_at_utc FROM stage_calendar
    UNION ALL SELECT 'calendar_dates', 'supplemented', loaded_at_utc FROM stage_calendar_dates
)
GROUP BY ALL
