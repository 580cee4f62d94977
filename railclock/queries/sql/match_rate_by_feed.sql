-- uses: variant_matches
SELECT
    schedule_source, route_id, start_date AS service_date,
    count(*) AS trip_count,
    count(n) AS matched_trips,
    count(*) FILTER (n > 1) AS fanout_trips,
    ((20000 * count(n) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS pct_matched
FROM (SELECT *, unnest(['regular', 'supplemented']) AS schedule_source FROM realtime_trips)
LEFT JOIN (SELECT schedule_source, trip_id, start_date, route_id, count(*) AS n FROM variant_matches GROUP BY ALL)
    USING (schedule_source, trip_id, start_date, route_id)
GROUP BY ALL
