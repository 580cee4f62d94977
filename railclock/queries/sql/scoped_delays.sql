-- uses: fact_full_refresh
SELECT
    *,
    timezone('America/New_York', predicted_arrival_time)::DATE AS predicted_arrival_date_ny,
    hour(timezone('America/New_York', predicted_arrival_time))::INTEGER AS predicted_arrival_hour_ny,
    predicted_delay_seconds AS delay
FROM fact_full_refresh SEMI JOIN route_scope USING (route_id)
