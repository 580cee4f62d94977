-- uses: realtime_trips, variant_calendars, variant_exceptions
-- Every service of either timetable is tried on every service date.
SELECT *, (weekly OR added) AND NOT removed AS active
FROM (
    SELECT
        s.schedule_source, d.service_date, s.service_id,
        EXISTS (
            FROM variant_calendars c
            WHERE c.schedule_source = s.schedule_source
                AND c.service_id IS NOT DISTINCT FROM s.service_id
                AND d.service_date BETWEEN c.start_date AND c.end_date
                AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(d.service_date)] = 1
        ) AS weekly,
        EXISTS (
            FROM variant_exceptions e
            WHERE e.schedule_source = s.schedule_source AND e.service_id IS NOT DISTINCT FROM s.service_id
                AND e.date = d.service_date AND e.exception_type = 1
        ) AS added,
        EXISTS (
            FROM variant_exceptions e
            WHERE e.schedule_source = s.schedule_source AND e.service_id = s.service_id
                AND e.date = d.service_date AND e.exception_type = 2
        ) AS removed
    FROM
        (SELECT DISTINCT start_date AS service_date FROM realtime_trips) d,
        (
            SELECT schedule_source, service_id FROM variant_calendars
            UNION SELECT schedule_source, service_id FROM variant_exceptions
        ) s
)
