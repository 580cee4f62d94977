-- uses: variant_instants
SELECT service_date, trip_id, stop_id, stop_sequence, arrival_time, scheduled_arrival_utc
FROM variant_active_trips
JOIN variant_stop_times USING (schedule_source, trip_id)
LEFT JOIN variant_instants USING (service_date, arrival_seconds)
WHERE schedule_source = 'supplemented'
