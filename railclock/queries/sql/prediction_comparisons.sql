-- uses: fact_full_refresh
SELECT * EXCLUDE (predicted_delay_seconds) FROM fact_full_refresh
