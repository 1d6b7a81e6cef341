-- Planned trips and headway when no routes table is stored: route attributes are NULL.
SELECT route_id, NULL::VARCHAR AS route_short_name, NULL::VARCHAR AS route_long_name, NULL::INTEGER AS route_type,
       direction_id, tipo_dia, hh, count(*) AS qtd_viagens_planejadas, 60.0::DOUBLE / count(*) AS headway_medio_min
FROM ({trips_with_hour}) t
GROUP BY ALL
