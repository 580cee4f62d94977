-- uses: stage_trips, stage_calendar, stage_calendar_dates
SELECT model, column_name, code::VARCHAR AS bad_value, count(*) AS row_count
FROM (
    SELECT 'stage_trips', 'direction_id', direction_id FROM stage_trips WHERE direction_id NOT IN (0, 1)
    UNION ALL
    SELECT 'stage_calendar', weekday, flag
    FROM stage_calendar UNPIVOT (flag FOR weekday IN (monday, tuesday, wednesday, thursday, friday, saturday, sunday))
    WHERE flag NOT IN (0, 1)
    UNION ALL
    SELECT 'stage_calendar_dates', 'exception_type', exception_type
    FROM stage_calendar_dates
    WHERE exception_type NOT IN (1, 2)
) codes(model, column_name, code)
GROUP BY ALL
