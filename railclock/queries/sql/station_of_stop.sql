SELECT stop_id, min(parent_station) AS parent FROM gtfs_stops WHERE parent_station != '' GROUP BY stop_id
