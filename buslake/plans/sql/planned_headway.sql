-- Average minutes between planned trips of each planned-service group.
SELECT route_id, direction_id, tipo_dia, hh, route_short_name, route_long_name, route_type,
       qtd_viagens_planejadas, 60.0::DOUBLE / qtd_viagens_planejadas AS headway_medio_min
FROM ({planned_service_build}) p
