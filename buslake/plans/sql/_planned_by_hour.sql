-- Planned trips per route, direction, day type and hour, NULL keys left out.
SELECT route_id, direction_id, tipo_dia, hh, sum(qtd_viagens_planejadas)::BIGINT AS viagens_planejadas
FROM ({planned_service_build}) p
WHERE route_id IS NOT NULL AND direction_id IS NOT NULL AND tipo_dia IS NOT NULL AND hh IS NOT NULL
GROUP BY ALL
