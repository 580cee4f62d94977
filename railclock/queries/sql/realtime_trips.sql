-- uses: stage_stop_updates
SELECT trip_id, start_date, route_id FROM stage_stop_updates GROUP BY ALL
