-- uses: trip_matches, prediction_comparisons
WITH classified AS (
    SELECT
        route_id,
        hour(timezone('America/New_York', ingested_at_utc))::INTEGER AS capture_hour_ny,
        CASE
            WHEN start_date IS NULL THEN 1
            WHEN NOT EXISTS (
                FROM trip_matches
                WHERE match_status = 'matched' AND realtime_trip_id = u.trip_id AND realtime_trip_start_date = u.start_date
            ) THEN 2
            WHEN timed IS NULL THEN 3
            WHEN NOT timed OR arrival_time IS NULL THEN 4
            ELSE 5
        END AS step
    FROM stage_stop_updates u, LATERAL (
        SELECT bool_or(c.scheduled_arrival_utc IS NOT NULL) AS timed
        FROM prediction_comparisons c
        WHERE c.realtime_trip_id = u.trip_id AND c.realtime_trip_start_date = u.start_date AND c.stop_id = u.stop_id
    )
)
SELECT
    route_id, capture_hour_ny,
    count(*) AS update_rows,
    count(*) FILTER (step = 1) AS no_date,
    count(*) FILTER (step = 2) AS unmatched,
    count(*) FILTER (step = 3) AS unscheduled_stop,
    count(*) FILTER (step = 4) AS no_delay,
    count(*) FILTER (step = 5) AS measured
FROM classified
GROUP BY ALL
