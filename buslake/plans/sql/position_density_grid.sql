-- Records and distinct vehicles per 0.01-degree cell and day period.
SELECT floor(lat * 100)::BIGINT AS cel_lat, floor(lon * 100)::BIGINT AS cel_lon, periodo_dia,
       count(*) AS registros, count(DISTINCT prefixo) AS veiculos
FROM ({enrich_positions}) e
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
GROUP BY ALL
