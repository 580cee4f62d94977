-- uses: scoped_delays, station_of_stop
SELECT
    station_id,
    (SELECT min(stop_name) FROM gtfs_stops s WHERE s.stop_id = station_id) AS station_name,
    realtime_trip_start_date,
    count(delay) AS prediction_count,
    (sign(sum(delay)) * ((200 * abs(sum(delay)) + prediction_count) // nullif(2 * prediction_count, 0))
        * 0.01)::DECIMAL(37, 2) AS avg_predicted_delay_seconds,
    median(delay)::DECIMAL(22, 2) AS median_predicted_delay_seconds,
    ((20000 * count_if(delay > 60) + prediction_count) // nullif(2 * prediction_count, 0)
        * 0.01)::DECIMAL(23, 2) AS pct_predicted_late,
    ((20000 * count_if(delay < -60) + prediction_count) // nullif(2 * prediction_count, 0)
        * 0.01)::DECIMAL(23, 2) AS pct_predicted_early,
    ((20000 * count_if(abs(delay) <= 60) + prediction_count) // nullif(2 * prediction_count, 0)
        * 0.01)::DECIMAL(23, 2) AS pct_roughly_on_time
FROM (SELECT *, coalesce(parent, stop_id) AS station_id FROM scoped_delays LEFT JOIN station_of_stop USING (stop_id))
GROUP BY station_id, realtime_trip_start_date
