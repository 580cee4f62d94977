-- uses: fact_full_refresh
FROM fact_full_refresh
