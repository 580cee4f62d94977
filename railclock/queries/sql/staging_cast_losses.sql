SELECT *, count(*) AS row_count
FROM (
    SELECT 'stage_routes', name, text
    FROM gtfs_routes UNPIVOT (text FOR name IN (route_type, route_sort_order, loaded_at_utc))
    UNION ALL SELECT 'stage_stops', name, text
    FROM gtfs_stops UNPIVOT (text FOR name IN (stop_lat, stop_lon, location_type, loaded_at_utc))
    UNION ALL SELECT 'stage_trips', name, text
    FROM gtfs_trips UNPIVOT (text FOR name IN (direction_id, loaded_at_utc))
    WHERE schedule_source = 'supplemented'
    UNION ALL SELECT 'stage_stop_times', name, text
    FROM gtfs_stop_times UNPIVOT (text FOR name IN (stop_sequence, loaded_at_utc))
    WHERE schedule_source = 'supplemented'
    UNION ALL SELECT 'stage_calendar', name, text
    FROM gtfs_calendar UNPIVOT (text FOR name IN (COLUMNS(* EXCLUDE (service_id, schedule_source))))
    WHERE schedule_source = 'supplemented'
    UNION ALL SELECT 'stage_calendar_dates', name, text
    FROM gtfs_calendar_dates UNPIVOT (text FOR name IN (date, exception_type, loaded_at_utc))
    WHERE schedule_source = 'supplemented'
    UNION ALL SELECT 'stage_stop_updates', 'start_date', start_date FROM rt_stop_updates
) texts(model, column_name, raw_value)
WHERE raw_value != '' AND CASE
    WHEN column_name = 'loaded_at_utc' THEN try_cast(raw_value AS TIMESTAMPTZ) IS NULL
    WHEN column_name IN ('stop_lat', 'stop_lon') THEN try_cast(raw_value AS DECIMAL(9, 6)) IS NULL
    WHEN column_name LIKE '%date' THEN try_strptime(if(raw_value >= '0001', regexp_extract(raw_value, '^[0-9]{8}$'), ''), '%Y%m%d') IS NULL
    ELSE try_cast(regexp_extract(raw_value, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) IS NULL
END
GROUP BY ALL
