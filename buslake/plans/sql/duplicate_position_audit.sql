-- Records, distinct (vehicle, fix time) pairs and repeats per line hour.
SELECT dt, hh, cod_linha, sentido, count(*) AS registros,
       count(DISTINCT (prefixo, ts_posicao)) AS distintos,
       count(*) - count(DISTINCT (prefixo, ts_posicao)) AS repetidos
FROM ({positions}) p GROUP BY ALL
