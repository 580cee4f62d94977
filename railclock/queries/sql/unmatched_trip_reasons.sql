-- uses: trip_matches, stage_trips
SELECT
    realtime_trip_id, realtime_trip_start_date, route_id,
    CASE
        WHEN realtime_trip_start_date IS NULL THEN 'no_date'
        WHEN EXISTS (
            FROM variant_matches r
            WHERE r.schedule_source = 'regular' AND r.trip_id = realtime_trip_id
                AND r.start_date = realtime_trip_start_date AND r.route_id = m.route_id
        ) THEN 'only_in_regular'
        WHEN EXISTS (
            FROM stage_trips t WHERE t.route_id = m.route_id AND ends_with(t.trip_id, realtime_trip_id)
        ) THEN 'service_not_running'
        WHEN EXISTS (FROM stage_trips WHERE ends_with(trip_id, realtime_trip_id)) THEN 'other_route'
        WHEN EXISTS (
            FROM stage_trips WHERE ends_with(upper(trip_id), upper(trim(realtime_trip_id, ' ')))
        ) THEN 'id_formatting'
        ELSE 'unknown_trip'
    END AS reason
FROM trip_matches m
WHERE match_status = 'unmatched'
