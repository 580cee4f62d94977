-- uses: active_services, trip_matches, prediction_comparisons, stage_trips, stage_stops
SELECT
    *,
    if(failures = 0, 'pass', 'error') AS status
FROM (
    SELECT 'active_services', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM active_services) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'realtime_trips', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM realtime_trips) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'trip_matches', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT * EXCLUDE (static_trip_id) REPLACE (if(match_status = 'matched', service_id, '') AS service_id)
        FROM trip_matches
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'prediction_comparisons', 'not_null', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT * EXCLUDE (route_id, predicted_arrival_time)
        FROM prediction_comparisons
    )) UNPIVOT (n FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'active_services', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM active_services GROUP BY service_date, service_id HAVING count(*) > 1)
    UNION ALL SELECT 'realtime_trips', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM realtime_trips GROUP BY trip_id, start_date HAVING count(*) > 1)
    UNION ALL SELECT 'trip_matches', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM trip_matches GROUP BY realtime_trip_id, realtime_trip_start_date HAVING count(*) > 1)
    UNION ALL SELECT 'prediction_comparisons', 'unique_grain', '*', count(*)
    FROM (SELECT 1 FROM prediction_comparisons GROUP BY realtime_trip_id, stop_id, ingested_at_utc HAVING count(*) > 1)
    UNION ALL SELECT 'trip_matches', 'accepted_values', 'match_status', count(DISTINCT match_status)
    FROM trip_matches WHERE match_status NOT IN ('matched', 'unmatched')
    UNION ALL SELECT 'trip_matches', 'relationships', 'static_trip_id', count(static_trip_id)
    FROM trip_matches c ANTI JOIN stage_trips p ON c.static_trip_id = p.trip_id
    UNION ALL SELECT 'prediction_comparisons', 'relationships', 'static_trip_id', count(static_trip_id)
    FROM prediction_comparisons c ANTI JOIN stage_trips p ON c.static_trip_id = p.trip_id
    UNION ALL SELECT 'prediction_comparisons', 'relationships', 'stop_id', count(stop_id)
    FROM prediction_comparisons c ANTI JOIN stage_stops p ON c.stop_id = p.stop_id
) results(model, check_type, column_name, failures)
