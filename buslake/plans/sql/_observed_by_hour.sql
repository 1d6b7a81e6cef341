-- Observed fleet rows on the planning keys, NULL keys left out.
SELECT cod_linha AS route_id, (sentido - 1)::INTEGER AS direction_id, tipo_dia,
       TRY_CAST(trim(hh) AS INTEGER) AS hh, frota_ativa
FROM ({kpi_active_fleet}) k
WHERE cod_linha IS NOT NULL AND sentido IS NOT NULL AND tipo_dia IS NOT NULL AND TRY_CAST(trim(hh) AS INTEGER) IS NOT NULL
