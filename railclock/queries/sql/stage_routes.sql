SELECT
    route_id, agency_id, route_short_name, route_long_name, route_desc,
    try_cast(regexp_extract(route_type, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS route_type,
    route_color, route_text_color,
    try_cast(regexp_extract(route_sort_order, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS route_sort_order,
    try_cast(loaded_at_utc AS TIMESTAMPTZ) AS loaded_at_utc
FROM gtfs_routes
