-- Distance and speed between each vehicle's consecutive distinct fix times.
WITH one AS (SELECT prefixo, ts_utc, arg_min(lat, (lat, lon)) AS lat, arg_min(lon, (lat, lon)) AS lon
             FROM ({_fixes}) f GROUP BY prefixo, ts_utc),
pairs AS (SELECT prefixo, lag(ts_utc) OVER w AS de_ts, ts_utc AS ate_ts, lag(lat) OVER w AS lat1,
                 lag(lon) OVER w AS lon1, lat AS lat2, lon AS lon2
          FROM one WINDOW w AS (PARTITION BY prefixo ORDER BY ts_utc))
SELECT prefixo, de_ts, ate_ts, d AS distancia_m,
       d / ((epoch_us(ate_ts) - epoch_us(de_ts)) / 1e6) * 3.6 AS velocidade_kmh
FROM (SELECT *, 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
                 + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)))) AS d
      FROM pairs WHERE de_ts IS NOT NULL) s
