SELECT
    trip_id, stop_id, arrival_time, departure_time,
    try_cast(regexp_extract(stop_sequence, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS stop_sequence,
    try_cast(loaded_at_utc AS TIMESTAMPTZ) AS loaded_at_utc
FROM gtfs_stop_times
WHERE schedule_source = 'supplemented'
