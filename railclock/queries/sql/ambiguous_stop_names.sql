SELECT stop_name, count(DISTINCT stop_id) AS stop_count
FROM gtfs_stops
WHERE stop_name IS NOT NULL
GROUP BY stop_name
HAVING stop_count > 1
