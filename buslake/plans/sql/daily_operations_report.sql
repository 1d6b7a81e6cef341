-- Vehicles, records, hours, peak hour and kilometres driven per date and line.
WITH p AS ({positions}),
hourly AS (SELECT dt, cod_linha, hh, count(DISTINCT prefixo) AS frota FROM p GROUP BY dt, cod_linha, hh),
peak AS (SELECT dt, cod_linha, hh, frota FROM hourly
         QUALIFY row_number() OVER (PARTITION BY dt, cod_linha ORDER BY frota DESC, hh) = 1),
one AS (SELECT dt, cod_linha, prefixo, ts_utc, arg_min(lat, (lat, lon)) AS lat, arg_min(lon, (lat, lon)) AS lon
        FROM ({_fixes}) f GROUP BY ALL),
steps AS (SELECT dt, cod_linha, lat AS lat2, lon AS lon2, lag(lat) OVER w AS lat1, lag(lon) OVER w AS lon1
          FROM one WINDOW w AS (PARTITION BY dt, cod_linha, prefixo ORDER BY ts_utc)),
driven AS (SELECT dt, cod_linha, sum(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
                 + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2))))) AS km
           FROM steps WHERE lat1 IS NOT NULL GROUP BY dt, cod_linha)
SELECT a.*, k.hh AS hora_pico, k.frota AS frota_pico, coalesce(d.km, 0.0) AS km_rodados
FROM (SELECT dt, cod_linha, count(DISTINCT prefixo) AS veiculos, count(*) AS registros, count(DISTINCT hh) AS horas
      FROM p GROUP BY dt, cod_linha) a
JOIN peak k ON k.dt = a.dt AND k.cod_linha IS NOT DISTINCT FROM a.cod_linha
LEFT JOIN driven d ON d.dt = a.dt AND d.cod_linha IS NOT DISTINCT FROM a.cod_linha
