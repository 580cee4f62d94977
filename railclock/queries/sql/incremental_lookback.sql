-- uses: fact_full_refresh, fact_before_change
FROM fact_full_refresh
WHERE coalesce(ingested_at_utc > (SELECT max(ingested_at_utc) FROM fact_before_change) - INTERVAL 1 HOUR, true)
