SELECT
    ingested_at_utc,
    CASE WHEN feed_generated_at_epoch BETWEEN -62135596800 AND 253402300799
        THEN to_timestamp(feed_generated_at_epoch) END AS feed_generated_at,
    entity_id, trip_id, route_id,
    try_strptime(if(start_date >= '0001', regexp_extract(start_date, '^[0-9]{8}$'), ''), '%Y%m%d')::DATE AS start_date,
    start_time,
    CASE WHEN trip_update_timestamp_epoch BETWEEN -62135596800 AND 253402300799
        THEN to_timestamp(trip_update_timestamp_epoch) END AS trip_update_timestamp,
    stop_id, stop_sequence,
    CASE WHEN arrival_time_epoch BETWEEN -62135596800 AND 253402300799
        THEN to_timestamp(arrival_time_epoch) END AS arrival_time,
    CASE WHEN departure_time_epoch BETWEEN -62135596800 AND 253402300799
        THEN to_timestamp(departure_time_epoch) END AS departure_time
FROM rt_stop_updates
