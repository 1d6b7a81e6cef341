-- Vehicle fixes with the nearest stop within 50 m.
WITH f AS (SELECT DISTINCT prefixo, cod_linha, sentido, ts_utc, lat, lon FROM vehicle_fixes
           WHERE ts_utc IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
d AS (SELECT f.*, s.stop_id,
             2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(s.stop_lat) - radians(f.lat)) / 2), 2)
               + cos(radians(f.lat)) * cos(radians(s.stop_lat)) * pow(sin((radians(s.stop_lon) - radians(f.lon)) / 2), 2)))) AS dist
      FROM f JOIN ({gtfs_stops_load}) s
        ON s.stop_lat BETWEEN f.lat - 0.001 AND f.lat + 0.001 AND s.stop_lon BETWEEN f.lon - 0.001 AND f.lon + 0.001)
SELECT prefixo, cod_linha, sentido, ts_utc, lat, lon, arg_min(stop_id, (dist, stop_id)) AS stop_id
FROM d WHERE dist <= 50 GROUP BY ALL
