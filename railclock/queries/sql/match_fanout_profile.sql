-- uses: stage_trips
WITH ids AS (
    SELECT n, (SELECT count(*) FROM stage_trips t WHERE ends_with(t.trip_id, u.trip_id)) AS candidates
    FROM (SELECT trip_id, count(*) AS n FROM rt_stop_updates GROUP BY trip_id) u
)
SELECT bucket, coalesce(sum(n), 0)::BIGINT AS update_rows, count(n) AS trip_ids
FROM (VALUES ('none', 0), ('one', 1), ('several', 2)) buckets(bucket, size)
LEFT JOIN ids ON least(candidates, 2) = size
GROUP BY bucket
