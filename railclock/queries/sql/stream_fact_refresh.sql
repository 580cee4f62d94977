-- uses: own_route_fact
SELECT * FROM own_route_fact QUALIFY count(*) OVER (PARTITION BY realtime_trip_id, stop_id, ingested_at_utc) = 1
