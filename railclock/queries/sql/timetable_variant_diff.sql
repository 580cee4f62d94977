-- uses: variant_stop_times
WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id, stop_id, arrival_seconds) AS sources
    FROM (SELECT DISTINCT schedule_source, trip_id, stop_id, arrival_seconds FROM variant_stop_times)
), trips AS (
    SELECT trip_id, if(count(DISTINCT schedule_source) = 1, 'only_' || min(schedule_source), NULL) AS one_sided
    FROM gtfs_trips
    WHERE trip_id IS NOT NULL
    GROUP BY trip_id
)
SELECT
    trip_id,
    coalesce(one_sided, if(min(sources) = 1, 'changed', 'same')) AS status,
    count(*) FILTER (schedule_source = 'regular') AS regular_calls,
    count(*) FILTER (schedule_source = 'supplemented') AS supplemented_calls,
    count(*) FILTER (sources = 1) AS differing_calls
FROM trips LEFT JOIN calls USING (trip_id)
GROUP BY trip_id, one_sided
