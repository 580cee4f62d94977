-- uses: fact_full_refresh
SELECT * FROM fact_full_refresh WHERE predicted_delay_seconds BETWEEN -7200 AND 7200
