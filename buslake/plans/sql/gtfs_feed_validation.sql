-- Counts of each kind of reference or value violation in the timetable.
SELECT 'trips_unknown_route' AS "check", count(*) AS n FROM gtfs_trips t
    WHERE NOT EXISTS (SELECT 1 FROM gtfs_routes r WHERE r.route_id = t.route_id)
UNION ALL SELECT 'trips_unknown_service', count(*) FROM gtfs_trips t
    WHERE t.service_id IS NULL OR NOT EXISTS (SELECT 1 FROM gtfs_calendar c WHERE c.service_id = t.service_id)
UNION ALL SELECT 'trips_repeated', (SELECT count(*) FROM gtfs_trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gtfs_trips) d)
UNION ALL SELECT 'trips_without_stop_times', count(*) FROM (SELECT DISTINCT trip_id FROM gtfs_trips) t
    WHERE NOT EXISTS (SELECT 1 FROM gtfs_stop_times s WHERE s.trip_id = t.trip_id)
UNION ALL SELECT 'stop_times_unknown_trip', count(*) FROM gtfs_stop_times s
    WHERE NOT EXISTS (SELECT 1 FROM gtfs_trips t WHERE t.trip_id = s.trip_id)
UNION ALL SELECT 'stop_times_unknown_stop', count(*) FROM gtfs_stop_times s
    WHERE NOT EXISTS (SELECT 1 FROM gtfs_stops p WHERE p.stop_id = s.stop_id)
UNION ALL SELECT 'stop_times_repeated_sequence', coalesce(sum(c), 0) FROM (
    SELECT count(*) AS c FROM gtfs_stop_times GROUP BY trip_id, stop_sequence HAVING count(*) > 1) r
UNION ALL SELECT 'stop_times_unreadable_departure', count(*) FROM gtfs_stop_times
    WHERE departure_time IS NOT NULL AND NOT regexp_matches(departure_time, '^\d{1,2}:\d{2}:\d{2}$')
UNION ALL SELECT 'routes_repeated_id', coalesce(sum(c), 0) FROM (
    SELECT count(*) AS c FROM gtfs_routes GROUP BY route_id HAVING count(*) > 1) r
UNION ALL SELECT 'stops_unreadable_coordinate', count(*) FROM ({coerce_coordinates}) c
    WHERE stop_lat IS NULL OR stop_lon IS NULL
