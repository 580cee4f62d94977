SELECT
    schedule_source, trip_id, stop_id, arrival_time,
    try_cast(regexp_extract(stop_sequence, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS stop_sequence,
    pieces[1] * 3600 + pieces[2] * 60 + pieces[3] AS arrival_seconds
FROM (
    SELECT *, [
        try_cast(regexp_extract(piece, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)::BIGINT
        FOR piece IN string_split(arrival_time, ':')
    ] AS pieces
    FROM gtfs_stop_times
)
