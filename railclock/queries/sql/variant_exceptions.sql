SELECT
    schedule_source, service_id,
    try_strptime(if(date >= '0001', regexp_extract(date, '^[0-9]{8}$'), ''), '%Y%m%d')::DATE AS date,
    try_cast(regexp_extract(exception_type, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS exception_type,
    try_cast(loaded_at_utc AS TIMESTAMPTZ) AS loaded_at_utc
FROM gtfs_calendar_dates
