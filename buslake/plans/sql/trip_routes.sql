-- Trips with an hour, with the attributes of every routes row of their route.
SELECT t.*, r.route_short_name, r.route_long_name, r.route_type
FROM ({trips_with_hour}) t LEFT JOIN ({gtfs_routes_load}) r ON t.route_id = r.route_id
