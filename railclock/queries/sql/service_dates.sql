-- uses: stage_stop_updates
SELECT DISTINCT start_date AS service_date, strftime(start_date, '%a') AS weekday_name
FROM stage_stop_updates
WHERE start_date IS NOT NULL
