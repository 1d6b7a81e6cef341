-- Planned trips and headway per route, direction, day type and departure hour.
WITH types AS ({calendar_day_type}),
firsts AS ({first_departure}),
routes AS (SELECT route_id, route_short_name, route_long_name, TRY_CAST(trim(route_type) AS INTEGER) AS route_type
           FROM gtfs_routes),
trips AS (
    SELECT t.route_id, TRY_CAST(trim(t.direction_id) AS INTEGER) AS direction_id, ty.tipo_dia,
           CASE WHEN strpos(f.departure_time, ':') > 0
                THEN (((TRY_CAST(trim(split_part(f.departure_time, ':', 1)) AS BIGINT) % 24) + 24) % 24)::INTEGER END AS hh
    FROM gtfs_trips t LEFT JOIN firsts f USING (trip_id) LEFT JOIN types ty ON t.service_id = ty.service_id)
SELECT t.route_id, r.route_short_name, r.route_long_name, r.route_type, t.direction_id, t.tipo_dia, t.hh,
       count(*) AS qtd_viagens_planejadas, 60.0::DOUBLE / count(*) AS headway_medio_min
FROM trips t LEFT JOIN routes r ON t.route_id = r.route_id
WHERE t.hh IS NOT NULL
GROUP BY ALL
