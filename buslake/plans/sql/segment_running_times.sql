-- Running times between stops passed one after the other, at most 15 minutes apart.
WITH calls AS (SELECT DISTINCT prefixo, cod_linha, sentido, ts_utc, stop_id FROM ({_snapped_fixes}) f),
pairs AS (SELECT cod_linha, sentido, stop_id AS a, ts_utc - INTERVAL 3 HOUR AS ts, lead(stop_id) OVER w AS b,
                 (epoch_us(lead(ts_utc) OVER w) - epoch_us(ts_utc)) / 1e6 AS s
          FROM calls WINDOW w AS (PARTITION BY prefixo, cod_linha, sentido ORDER BY ts_utc, stop_id)),
means AS (SELECT cod_linha, sentido, a, b,
                 CASE dayofweek(ts) WHEN 0 THEN 'Domingo' WHEN 6 THEN 'Sábado' ELSE 'Dia útil' END AS tipo_dia,
                 hour(ts)::INTEGER AS hh, count(*) AS n, avg(s) AS s
          FROM pairs WHERE a <> b AND s > 0 AND s <= 900 GROUP BY ALL),
far AS (SELECT m.*, 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(y.stop_lat) - radians(x.stop_lat)) / 2), 2)
                    + cos(radians(x.stop_lat)) * cos(radians(y.stop_lat)) * pow(sin((radians(y.stop_lon) - radians(x.stop_lon)) / 2), 2)))) AS d
        FROM means m JOIN ({gtfs_stops_load}) x ON x.stop_id = m.a JOIN ({gtfs_stops_load}) y ON y.stop_id = m.b)
SELECT cod_linha, sentido, a AS de_stop_id, b AS ate_stop_id, tipo_dia, hh, n AS passagens, s AS tempo_medio_s,
       d AS distancia_m, d / s * 3.6 AS velocidade_kmh
FROM far
