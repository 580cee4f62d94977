-- uses: stage_stops
SELECT * EXCLUDE (loaded_at_utc) FROM stage_stops
