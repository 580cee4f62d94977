-- uses: variant_active_trips
SELECT * EXCLUDE (schedule_source) FROM variant_active_trips WHERE schedule_source = 'supplemented'
