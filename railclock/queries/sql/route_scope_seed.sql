SELECT
    route_id,
    CASE
        WHEN route_id IS NULL THEN 'missing'
        WHEN NOT EXISTS (FROM gtfs_routes r WHERE r.route_id = s.route_id) THEN 'unknown'
        WHEN count(*) OVER (PARTITION BY route_id) > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM route_scope s
