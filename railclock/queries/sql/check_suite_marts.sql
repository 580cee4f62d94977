-- uses: dim_routes, dim_stops, dim_trips, route_scope_seed
-- uses: route_delay_summary, stop_route_delay_summary, stop_delay_summary
SELECT
    *,
    if(failures = 0, 'pass', 'error') AS status
FROM (
    SELECT 'dim_stops', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT stop_id
        FROM dim_stops
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_routes', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT route_id
        FROM dim_routes
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_trips', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT trip_id
        FROM dim_trips
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'route_scope_seed', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT route_id
        FROM route_scope_seed
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_stops', 'unique', 'stop_id', count(*)
    FROM (SELECT 1 FROM dim_stops GROUP BY stop_id HAVING count(stop_id) > 1)
    UNION ALL SELECT 'dim_routes', 'unique', 'route_id', count(*)
    FROM (SELECT 1 FROM dim_routes GROUP BY route_id HAVING count(route_id) > 1)
    UNION ALL SELECT 'dim_trips', 'unique', 'trip_id', count(*)
    FROM (SELECT 1 FROM dim_trips GROUP BY trip_id HAVING count(trip_id) > 1)
    UNION ALL SELECT 'route_scope_seed', 'unique', 'route_id', count(*)
    FROM (SELECT 1 FROM route_scope_seed GROUP BY route_id HAVING count(route_id) > 1)
    UNION ALL SELECT 'fact_full_refresh', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT static_trip_id, stop_id, route_id
        FROM fact_full_refresh
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'route_delay_summary', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT route_id, predicted_arrival_date_ny, predicted_arrival_hour_ny, predicted_arrival_hour_ts_ny, prediction_count
        FROM route_delay_summary
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stop_route_delay_summary', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT stop_id, route_id, predicted_arrival_date_ny, predicted_arrival_hour_ny, prediction_count
        FROM stop_route_delay_summary
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stop_delay_summary', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT stop_id, predicted_arrival_date_ny, predicted_arrival_hour_ny, prediction_count
        FROM stop_delay_summary
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_full_refresh', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM fact_full_refresh GROUP BY realtime_trip_id, stop_id, ingested_at_utc HAVING count(*) > 1)
    UNION ALL SELECT 'route_delay_summary', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM route_delay_summary GROUP BY route_id, predicted_arrival_hour_ts_ny HAVING count(*) > 1)
    UNION ALL SELECT 'stop_route_delay_summary', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM stop_route_delay_summary GROUP BY stop_id, route_id, predicted_arrival_date_ny, predicted_arrival_hour_ny HAVING count(*) > 1)
    UNION ALL SELECT 'stop_delay_summary', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM stop_delay_summary GROUP BY stop_id, predicted_arrival_date_ny, predicted_arrival_hour_ny HAVING count(*) > 1)
    UNION ALL SELECT 'route_delay_summary', 'accepted_values', 'predicted_arrival_hour_ny', count(DISTINCT predicted_arrival_hour_ny)
    FROM route_delay_summary WHERE predicted_arrival_hour_ny NOT BETWEEN 0 AND 23
    UNION ALL SELECT 'stop_route_delay_summary', 'accepted_values', 'predicted_arrival_hour_ny', count(DISTINCT predicted_arrival_hour_ny)
    FROM stop_route_delay_summary WHERE predicted_arrival_hour_ny NOT BETWEEN 0 AND 23
    UNION ALL SELECT 'stop_delay_summary', 'accepted_values', 'predicted_arrival_hour_ny', count(DISTINCT predicted_arrival_hour_ny)
    FROM stop_delay_summary WHERE predicted_arrival_hour_ny NOT BETWEEN 0 AND 23
    UNION ALL SELECT 'fact_full_refresh', 'relationships', 'static_trip_id', count(static_trip_id)
    FROM fact_full_refresh c ANTI JOIN dim_trips p ON c.static_trip_id = p.trip_id
    UNION ALL SELECT 'fact_full_refresh', 'relationships', 'stop_id', count(stop_id)
    FROM fact_full_refresh c ANTI JOIN dim_stops p ON c.stop_id = p.stop_id
    UNION ALL SELECT 'stop_route_delay_summary', 'relationships', 'stop_id', count(stop_id)
    FROM stop_route_delay_summary c ANTI JOIN dim_stops p ON c.stop_id = p.stop_id
    UNION ALL SELECT 'stop_delay_summary', 'relationships', 'stop_id', count(stop_id)
    FROM stop_delay_summary c ANTI JOIN dim_stops p ON c.stop_id = p.stop_id
    UNION ALL SELECT 'fact_full_refresh', 'relationships', 'route_id', count(route_id)
    FROM fact_full_refresh c ANTI JOIN dim_routes p ON c.route_id = p.route_id
    UNION ALL SELECT 'route_delay_summary', 'relationships', 'route_id', count(route_id)
    FROM route_delay_summary c ANTI JOIN dim_routes p ON c.route_id = p.route_id
    UNION ALL SELECT 'stop_route_delay_summary', 'relationships', 'route_id', count(route_id)
    FROM stop_route_delay_summary c ANTI JOIN dim_routes p ON c.route_id = p.route_id
    UNION ALL SELECT 'route_scope_seed', 'relationships', 'route_id', count(route_id)
    FROM route_scope_seed c ANTI JOIN dim_routes p ON c.route_id = p.route_id
) results(model, check_type, column_name, failures)
