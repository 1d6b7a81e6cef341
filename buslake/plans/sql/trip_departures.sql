-- Every trips row with its first departure.
SELECT t.trip_id, t.route_id, t.service_id, t.direction_id, f.departure_time
FROM gtfs_trips t LEFT JOIN ({first_departure}) f ON t.trip_id = f.trip_id
