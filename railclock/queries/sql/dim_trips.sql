-- uses: stage_trips
SELECT trip_id, trip_headsign, route_id, service_id, shape_id, direction_id FROM stage_trips
