SELECT
    schedule_source, service_id,
    try_cast(regexp_extract(monday, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS monday,
    try_cast(regexp_extract(tuesday, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS tuesday,
    try_cast(regexp_extract(wednesday, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS wednesday,
    try_cast(regexp_extract(thursday, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS thursday,
    try_cast(regexp_extract(friday, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS friday,
    try_cast(regexp_extract(saturday, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS saturday,
    try_cast(regexp_extract(sunday, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS sunday,
    try_strptime(if(start_date >= '0001', regexp_extract(start_date, '^[0-9]{8}$'), ''), '%Y%m%d')::DATE AS start_date,
    try_strptime(if(end_date >= '0001', regexp_extract(end_date, '^[0-9]{8}$'), ''), '%Y%m%d')::DATE AS end_date,
    try_cast(loaded_at_utc AS TIMESTAMPTZ) AS loaded_at_utc
FROM gtfs_calendar
