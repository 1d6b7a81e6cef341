-- Distinct vehicles and records per line and direction by local hour of the fix.
SELECT cod_linha, sentido, date_trunc('hour', ts_local) AS hora_local,
       count(DISTINCT prefixo) AS frota_ativa, count(*) AS registros
FROM ({enrich_positions}) e WHERE ts_local IS NOT NULL GROUP BY ALL
