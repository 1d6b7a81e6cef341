-- Distinct vehicles, records and lines per day, day and hour, day and line, and all three.
WITH p AS (SELECT * FROM ({positions}) x WHERE prefixo IS NOT NULL)
SELECT 'dia' AS nivel, dt, NULL AS hh, NULL AS cod_linha, count(DISTINCT prefixo) AS veiculos,
       count(*) AS registros, count(DISTINCT cod_linha) AS linhas FROM p GROUP BY dt
UNION ALL
SELECT 'dia_hora', dt, hh, NULL, count(DISTINCT prefixo), count(*), count(DISTINCT cod_linha) FROM p GROUP BY dt, hh
UNION ALL
SELECT 'dia_linha', dt, NULL, cod_linha, count(DISTINCT prefixo), count(*), count(DISTINCT cod_linha) FROM p GROUP BY dt, cod_linha
UNION ALL
SELECT 'dia_hora_linha', dt, hh, cod_linha, count(DISTINCT prefixo), count(*), count(DISTINCT cod_linha)
FROM p GROUP BY dt, hh, cod_linha
