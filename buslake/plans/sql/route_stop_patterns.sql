-- Distinct ordered stop patterns per route and direction, with the trips using each.
WITH patterns AS (
    SELECT trip_id, list(stop_id ORDER BY TRY_CAST(trim(stop_sequence) AS BIGINT) ASC NULLS LAST, stop_id) AS paradas
    FROM gtfs_stop_times GROUP BY trip_id)
SELECT t.route_id, t.direction_id, p.paradas, len(p.paradas)::BIGINT AS n_paradas, count(DISTINCT t.trip_id) AS viagens
FROM (SELECT DISTINCT route_id, direction_id, trip_id FROM gtfs_trips) t JOIN patterns p ON t.trip_id = p.trip_id
GROUP BY ALL
