-- Planned hours with trips and no matching observed hour with a vehicle.
SELECT p.route_id, p.direction_id, p.tipo_dia, p.hh, p.viagens_planejadas
FROM ({_planned_by_hour}) p
WHERE p.viagens_planejadas > 0 AND NOT EXISTS (
    SELECT 1 FROM ({_observed_by_hour}) o
    WHERE o.frota_ativa > 0 AND o.route_id = p.route_id AND o.direction_id = p.direction_id
      AND o.tipo_dia = p.tipo_dia AND o.hh = p.hh)
