-- uses: service_dates, stage_calendar
SELECT service_date, weekday_name, service_id
FROM service_dates JOIN stage_calendar ON service_date BETWEEN start_date AND end_date
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
