-- Planned trips next to mean observed fleet per route, direction, day type and hour.
WITH o AS (SELECT route_id, direction_id, tipo_dia, hh, avg(frota_ativa::DOUBLE) AS frota_media_observada,
                  count(*) AS horas_observadas
           FROM ({_observed_by_hour}) x GROUP BY ALL)
SELECT coalesce(p.route_id, o.route_id) AS route_id, coalesce(p.direction_id, o.direction_id) AS direction_id,
       coalesce(p.tipo_dia, o.tipo_dia) AS tipo_dia, coalesce(p.hh, o.hh) AS hh,
       coalesce(p.viagens_planejadas, 0)::BIGINT AS viagens_planejadas, o.frota_media_observada,
       coalesce(o.horas_observadas, 0)::BIGINT AS horas_observadas
FROM ({_planned_by_hour}) p FULL OUTER JOIN o
  ON p.route_id = o.route_id AND p.direction_id = o.direction_id AND p.tipo_dia = o.tipo_dia AND p.hh = o.hh
