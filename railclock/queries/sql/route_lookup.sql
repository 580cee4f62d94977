SELECT route_id, route_long_name FROM gtfs_routes SEMI JOIN route_scope USING (route_id)
