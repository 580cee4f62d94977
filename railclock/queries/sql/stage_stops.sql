SELECT
    stop_id, stop_name,
    try_cast(stop_lat AS DECIMAL(9, 6)) AS stop_lat,
    try_cast(stop_lon AS DECIMAL(9, 6)) AS stop_lon,
    try_cast(regexp_extract(location_type, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS location_type,
    parent_station,
    try_cast(loaded_at_utc AS TIMESTAMPTZ) AS loaded_at_utc
FROM gtfs_stops
