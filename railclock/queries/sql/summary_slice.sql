-- uses: stop_route_delay_summary
SELECT *
FROM stop_route_delay_summary
WHERE route_id IN ('K', 'P', 'T')
    AND predicted_arrival_date_ny BETWEEN DATE '2026-10-30' AND DATE '2026-11-03'
    AND predicted_arrival_hour_ny IN (7, 8, 9, 16, 17, 18)
