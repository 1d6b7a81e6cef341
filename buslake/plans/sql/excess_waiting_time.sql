-- Observed and planned mean wait per line, direction, day type and hour, from fixes within 50 m of a stop.
WITH calls AS (SELECT DISTINCT prefixo, cod_linha, sentido, stop_id, ts_utc FROM ({_snapped_fixes}) f),
visits AS (SELECT * FROM calls
           QUALIFY coalesce(ts_utc - lag(ts_utc) OVER (PARTITION BY cod_linha, sentido, stop_id, prefixo ORDER BY ts_utc)
                            > INTERVAL 10 MINUTE, true)),
pairs AS (SELECT *, lag(ts_utc) OVER w AS prev_ts, lag(prefixo) OVER w AS prev_prefixo
          FROM visits WINDOW w AS (PARTITION BY cod_linha, sentido, stop_id ORDER BY ts_utc, prefixo)),
heads AS (SELECT cod_linha, sentido, ts_utc - INTERVAL 3 HOUR AS ts, (epoch_us(ts_utc) - epoch_us(prev_ts)) / 6e7 AS h
          FROM pairs WHERE prev_prefixo <> prefixo),
observed AS (SELECT cod_linha, sentido,
                    CASE dayofweek(ts) WHEN 0 THEN 'Domingo' WHEN 6 THEN 'Sábado' ELSE 'Dia útil' END AS tipo_dia,
                    hour(ts)::INTEGER AS hh, sum(h * h) / (2 * sum(h)) AS wait
             FROM heads GROUP BY 1, 2, 3, 4 HAVING sum(h) > 0),
planned AS (SELECT route_id, direction_id, tipo_dia, hh, count(DISTINCT trip_id) AS n
            FROM ({trips_with_hour}) t GROUP BY ALL)
SELECT o.cod_linha, o.sentido, o.tipo_dia, o.hh, wait AS espera_observada_min, coalesce(n, 0) AS viagens_planejadas,
       30.0 / n AS espera_planejada_min, wait - 30.0 / n AS excesso_min
FROM observed o LEFT JOIN planned p
  ON p.route_id = o.cod_linha AND p.direction_id = o.sentido - 1 AND p.tipo_dia = o.tipo_dia AND p.hh = o.hh
