-- uses: fact_full_refresh
FROM fact_full_refresh WHERE route_id IN (SELECT route_id FROM route_scope)
