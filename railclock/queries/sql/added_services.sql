-- uses: service_dates, stage_calendar_dates
SELECT service_date, weekday_name, service_id
FROM service_dates JOIN stage_calendar_dates ON date = service_date AND exception_action = 'add_service'
