-- uses: variant_service_days, stage_calendar
SELECT
    service_date, service_id, weekly, added, removed,
    NOT EXISTS (FROM stage_calendar c WHERE c.service_id = d.service_id) AS exception_only,
    active
FROM variant_service_days d
WHERE schedule_source = 'supplemented' AND service_id IS NOT NULL AND (weekly OR added OR removed)
