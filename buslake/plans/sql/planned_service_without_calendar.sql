-- Planned trips and headway when the feed has no calendar: every service is Outro.
WITH routes AS ({gtfs_routes_load}),
trips AS (
    SELECT t.route_id, TRY_CAST(trim(t.direction_id) AS INTEGER) AS direction_id, 'Outro' AS tipo_dia,
           CASE WHEN strpos(f.departure_time, ':') > 0
                THEN (((TRY_CAST(trim(split_part(f.departure_time, ':', 1)) AS BIGINT) % 24) + 24) % 24)::INTEGER END AS hh
    FROM gtfs_trips t LEFT JOIN ({first_departure}) f USING (trip_id))
SELECT t.route_id, r.route_short_name, r.route_long_name, r.route_type, t.direction_id, t.tipo_dia, t.hh,
       count(*) AS qtd_viagens_planejadas, 60.0::DOUBLE / count(*) AS headway_medio_min
FROM trips t LEFT JOIN routes r ON t.route_id = r.route_id
WHERE t.hh IS NOT NULL
GROUP BY ALL
