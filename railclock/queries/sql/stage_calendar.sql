-- uses: variant_calendars
SELECT * EXCLUDE (schedule_source) FROM variant_calendars WHERE schedule_source = 'supplemented'
