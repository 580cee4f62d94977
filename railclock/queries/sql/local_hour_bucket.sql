-- uses: fact_full_refresh
SELECT
    * EXCLUDE (wall_clock),
    wall_clock::DATE AS predicted_arrival_date_ny,
    hour(wall_clock)::INTEGER AS predicted_arrival_hour_ny,
    predicted_arrival_time - (wall_clock - date_trunc('hour', wall_clock)) AS predicted_arrival_hour_ts_ny
FROM (SELECT *, timezone('America/New_York', predicted_arrival_time) AS wall_clock FROM fact_full_refresh)
