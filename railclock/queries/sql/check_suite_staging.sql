-- uses: stage_routes, stage_stops, stage_trips, stage_stop_times
-- uses: stage_calendar, stage_calendar_dates, stage_stop_updates
SELECT
    *,
    CASE
        WHEN failures = 0 THEN 'pass'
        WHEN (model, check_type, column_name) = ('stage_stop_updates', 'relationships', 'stop_id') THEN 'warn'
        ELSE 'error'
    END AS status
FROM (
    SELECT 'stage_routes', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT route_id, loaded_at_utc
        FROM stage_routes
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stage_stops', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT stop_id, loaded_at_utc
        FROM stage_stops
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stage_trips', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT trip_id, route_id, direction_id, loaded_at_utc
        FROM stage_trips
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stage_stop_times', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM stage_stop_times) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stage_calendar', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM stage_calendar) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stage_calendar_dates', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM stage_calendar_dates) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stage_stop_updates', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT ingested_at_utc, feed_generated_at, trip_id, route_id, stop_id, arrival_time, departure_time
        FROM stage_stop_updates
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'stage_routes', 'unique', 'route_id', count(*)
    FROM (SELECT 1 FROM stage_routes GROUP BY route_id HAVING count(route_id) > 1)
    UNION ALL SELECT 'stage_stops', 'unique', 'stop_id', count(*)
    FROM (SELECT 1 FROM stage_stops GROUP BY stop_id HAVING count(stop_id) > 1)
    UNION ALL SELECT 'stage_trips', 'unique', 'trip_id', count(*)
    FROM (SELECT 1 FROM stage_trips GROUP BY trip_id HAVING count(trip_id) > 1)
    UNION ALL SELECT 'stage_calendar', 'unique', 'service_id', count(*)
    FROM (SELECT 1 FROM stage_calendar GROUP BY service_id HAVING count(service_id) > 1)
    UNION ALL SELECT 'stage_stop_times', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM stage_stop_times GROUP BY trip_id, stop_sequence HAVING count(*) > 1)
    UNION ALL SELECT 'stage_stop_updates', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM stage_stop_updates GROUP BY trip_id, stop_id, ingested_at_utc HAVING count(*) > 1)
    UNION ALL SELECT 'stage_calendar_dates', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM stage_calendar_dates GROUP BY service_id, date HAVING count(*) > 1)
    UNION ALL SELECT 'stage_trips', 'accepted_values', 'direction_id', count(DISTINCT direction_id)
    FROM stage_trips WHERE direction_id NOT IN (0, 1)
    UNION ALL SELECT 'stage_calendar', 'accepted_values', 'monday', count(DISTINCT monday)
    FROM stage_calendar WHERE monday NOT IN (0, 1)
    UNION ALL SELECT 'stage_calendar', 'accepted_values', 'tuesday', count(DISTINCT tuesday)
    FROM stage_calendar WHERE tuesday NOT IN (0, 1)
    UNION ALL SELECT 'stage_calendar', 'accepted_values', 'wednesday', count(DISTINCT wednesday)
    FROM stage_calendar WHERE wednesday NOT IN (0, 1)
    UNION ALL SELECT 'stage_calendar', 'accepted_values', 'thursday', count(DISTINCT thursday)
    FROM stage_calendar WHERE thursday NOT IN (0, 1)
    UNION ALL SELECT 'stage_calendar', 'accepted_values', 'friday', count(DISTINCT friday)
    FROM stage_calendar WHERE friday NOT IN (0, 1)
    UNION ALL SELECT 'stage_calendar', 'accepted_values', 'saturday', count(DISTINCT saturday)
    FROM stage_calendar WHERE saturday NOT IN (0, 1)
    UNION ALL SELECT 'stage_calendar', 'accepted_values', 'sunday', count(DISTINCT sunday)
    FROM stage_calendar WHERE sunday NOT IN (0, 1)
    UNION ALL SELECT 'stage_calendar_dates', 'accepted_values', 'exception_type', count(DISTINCT exception_type)
    FROM stage_calendar_dates WHERE exception_type NOT IN (1, 2)
    UNION ALL SELECT 'stage_calendar_dates', 'accepted_values', 'exception_action', count(DISTINCT exception_action)
    FROM stage_calendar_dates WHERE exception_action NOT IN ('add_service', 'remove_service')
    UNION ALL SELECT 'stage_trips', 'relationships', 'route_id', count(route_id)
    FROM stage_trips c ANTI JOIN stage_routes p ON c.route_id = p.route_id
    UNION ALL SELECT 'stage_stop_updates', 'relationships', 'route_id', count(route_id)
    FROM stage_stop_updates c ANTI JOIN stage_routes p ON c.route_id = p.route_id
    UNION ALL SELECT 'stage_stop_times', 'relationships', 'stop_id', count(stop_id)
    FROM stage_stop_times c ANTI JOIN stage_stops p ON c.stop_id = p.stop_id
    UNION ALL SELECT 'stage_stop_updates', 'relationships', 'stop_id', count(stop_id)
    FROM stage_stop_updates c ANTI JOIN stage_stops p ON c.stop_id = p.stop_id
    UNION ALL SELECT 'stage_stop_times', 'relationships', 'trip_id', count(trip_id)
    FROM stage_stop_times c ANTI JOIN stage_trips p ON c.trip_id = p.trip_id
) results(model, check_type, column_name, failures)
