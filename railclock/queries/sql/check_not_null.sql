-- uses: stage_stop_updates
SELECT *
FROM (
    SELECT
        unnest([
            if(ingested_at_utc IS NULL, 'ingested_at_utc', NULL),
            if(feed_generated_at IS NULL, 'feed_generated_at', NULL),
            if(trip_id IS NULL, 'trip_id', NULL),
            if(route_id IS NULL, 'route_id', NULL),
            if(stop_id IS NULL, 'stop_id', NULL),
            if(arrival_time IS NULL, 'arrival_time', NULL),
            if(departure_time IS NULL, 'departure_time', NULL)
        ]) AS column_name,
        ingested_at_utc, trip_id, start_date, route_id, stop_id
    FROM stage_stop_updates
)
WHERE column_name IS NOT NULL
