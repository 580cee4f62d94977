-- uses: latest_prediction, station_of_stop
WITH RECURSIVE calls AS (
    SELECT
        realtime_trip_start_date AS day, realtime_trip_id AS trip, coalesce(parent, stop_id) AS station_id,
        unnest(['scheduled', 'predicted']) AS clock,
        unnest([scheduled_arrival_utc, predicted_arrival_time]) AS moment
    FROM latest_prediction LEFT JOIN station_of_stop USING (stop_id)
), visits AS (
    SELECT DISTINCT
        day, clock,
        (SELECT c.station_id FROM calls c GROUP BY c.station_id ORDER BY count(*) DESC, c.station_id LIMIT 1) AS station_id,
        timezone('America/New_York', day + INTERVAL 8 HOUR) AS moment
    FROM calls
    UNION
    SELECT v.day, v.clock, alight.station_id, alight.moment
    FROM visits v
    JOIN calls board
        ON board.day = v.day AND board.clock = v.clock AND board.station_id = v.station_id AND board.moment >= v.moment
    JOIN calls alight
        ON alight.day = v.day AND alight.clock = v.clock AND alight.trip = board.trip AND alight.moment > board.moment
)
SELECT
    day AS realtime_trip_start_date, station_id,
    min(moment) FILTER (clock = 'scheduled') AS scheduled_earliest,
    min(moment) FILTER (clock = 'predicted') AS predicted_earliest,
    (epoch(predicted_earliest) - epoch(scheduled_earliest))::BIGINT AS journey_delay_seconds
FROM visits
GROUP BY day, station_id
