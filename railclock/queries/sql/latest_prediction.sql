-- uses: usable_predictions
SELECT *, count(DISTINCT ingested_at_utc) OVER same_call AS captures
FROM usable_predictions
WINDOW same_call AS (PARTITION BY realtime_trip_id, realtime_trip_start_date, stop_id)
QUALIFY row_number() OVER (
    same_call ORDER BY ingested_at_utc DESC, abs(predicted_delay_seconds),
        predicted_arrival_time, scheduled_arrival_utc, static_trip_id, route_id
) = 1
