-- uses: active_trips, trip_matches
SELECT DISTINCT a.*
FROM active_trips a
ANTI JOIN trip_matches m ON m.static_trip_id = a.trip_id AND m.realtime_trip_start_date = a.service_date
WHERE a.trip_id IS NOT NULL
