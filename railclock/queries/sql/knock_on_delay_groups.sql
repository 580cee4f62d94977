-- uses: latest_prediction
WITH RECURSIVE calls AS (
    SELECT
        {'day': realtime_trip_start_date, 'id': realtime_trip_id} AS trip,
        stop_id, epoch(predicted_arrival_time) AS arrival, predicted_delay_seconds > 60 AS late
    FROM latest_prediction
), successions AS (
    SELECT lag(trip) OVER platform AS here, trip AS there
    FROM calls
    WINDOW platform AS (PARTITION BY stop_id ORDER BY arrival, trip)
    QUALIFY late AND lag(late) OVER platform AND arrival - lag(arrival) OVER platform <= 300
), links AS (
    FROM successions UNION SELECT there, here FROM successions
), reach AS (
    SELECT DISTINCT trip, trip AS reached FROM calls WHERE late
    UNION
    SELECT trip, there FROM reach JOIN links ON here = reached
)
SELECT
    trip.id AS realtime_trip_id, trip.day AS realtime_trip_start_date,
    min(reached).day AS group_start_date, min(reached).id AS group_trip_id, count(*) AS group_size
FROM reach
GROUP BY trip
