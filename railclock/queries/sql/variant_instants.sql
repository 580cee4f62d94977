-- uses: variant_active_trips, variant_stop_times
-- DuckDB reads a repeated local time as its second occurrence, so the hour before is tried too.
SELECT
    service_date, arrival_seconds,
    if(timezone('America/New_York', instant - INTERVAL 1 HOUR) = wall_clock, instant - INTERVAL 1 HOUR, instant)
        AS scheduled_arrival_utc
FROM (
    SELECT DISTINCT
        service_date, arrival_seconds,
        service_date + to_seconds(arrival_seconds) AS wall_clock,
        timezone('America/New_York', wall_clock) AS instant
    FROM variant_active_trips JOIN variant_stop_times USING (schedule_source, trip_id)
)
WHERE year(wall_clock) BETWEEN 1 AND 9999 AND instant < TIMESTAMPTZ '10000-01-01 00:00:00+00'
