-- Each distinct fix snapped to its nearest loaded stop within 150 m (ties: smallest stop_id).
WITH f AS (SELECT DISTINCT prefixo, ts_utc, lat, lon FROM ({_fixes}) x),
d AS (SELECT f.*, s.stop_id,
             2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(s.stop_lat) - radians(f.lat)) / 2), 2)
               + cos(radians(f.lat)) * cos(radians(s.stop_lat)) * pow(sin((radians(s.stop_lon) - radians(f.lon)) / 2), 2)))) AS dist
      FROM f, ({gtfs_stops_load}) s
      WHERE abs(s.stop_lat - f.lat) < 0.01 AND abs(s.stop_lon - f.lon) < 0.02)
SELECT prefixo, ts_utc, lat, lon, arg_min(stop_id, (dist, stop_id)) AS stop_id, min(dist) AS distancia_m
FROM d WHERE dist <= 150 GROUP BY prefixo, ts_utc, lat, lon
