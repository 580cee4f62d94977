-- uses: variant_facts
SELECT * EXCLUDE (schedule_source, own_route) FROM variant_facts WHERE schedule_source = 'supplemented'
