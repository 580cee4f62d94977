SELECT
    trip_id, route_id, service_id, trip_headsign,
    try_cast(regexp_extract(direction_id, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS direction_id,
    shape_id,
    try_cast(loaded_at_utc AS TIMESTAMPTZ) AS loaded_at_utc
FROM gtfs_trips
WHERE schedule_source = 'supplemented'
