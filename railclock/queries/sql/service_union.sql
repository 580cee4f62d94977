-- uses: weekly_services, added_services
FROM weekly_services UNION FROM added_services
