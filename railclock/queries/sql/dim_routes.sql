-- uses: stage_routes
SELECT * EXCLUDE (loaded_at_utc) FROM stage_routes
