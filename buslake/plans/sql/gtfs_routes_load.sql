-- The seven standard route columns, route_type as integer, every row kept.
SELECT route_id, agency_id, route_short_name, route_long_name, route_desc,
       TRY_CAST(trim(route_type) AS INTEGER) AS route_type, route_url
FROM gtfs_routes
