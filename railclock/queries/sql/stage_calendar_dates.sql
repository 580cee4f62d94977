-- uses: variant_exceptions
SELECT
    service_id, date, exception_type,
    CASE exception_type WHEN 1 THEN 'add_service' WHEN 2 THEN 'remove_service' END AS exception_action,
    loaded_at_utc
FROM variant_exceptions
WHERE schedule_source = 'supplemented'
