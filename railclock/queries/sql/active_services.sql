-- uses: variant_service_days
SELECT service_date, strftime(service_date, '%a') AS weekday_name, service_id
FROM variant_service_days
WHERE schedule_source = 'supplemented' AND active
