-- Trips run and planned per line, direction, operating day (04:00 to 04:00) and hour of the start.
WITH fixes AS (SELECT DISTINCT prefixo, cod_linha, sentido, ts_utc FROM vehicle_fixes WHERE ts_utc IS NOT NULL AND sentido IS NOT NULL),
marked AS (SELECT *, coalesce(ts_utc - lag(ts_utc) OVER w > INTERVAL 15 MINUTE, true)::INTEGER AS first
           FROM fixes WINDOW w AS (PARTITION BY prefixo, cod_linha, sentido ORDER BY ts_utc)),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY prefixo, cod_linha, sentido ORDER BY ts_utc) AS trip FROM marked),
run AS (SELECT cod_linha, sentido, min(ts_utc) - INTERVAL 3 HOUR AS start FROM numbered
        GROUP BY prefixo, cod_linha, sentido, trip HAVING max(ts_utc) - min(ts_utc) >= INTERVAL 10 MINUTE),
plan AS (SELECT DISTINCT t.trip_id, t.route_id AS cod_linha, TRY_CAST(trim(t.direction_id) AS BIGINT) + 1 AS sentido,
                d.data::TIMESTAMP + to_seconds(s.inicio_s) AS start
         FROM gtfs_trips t JOIN ({calendar_service_dates}) d ON d.service_id = t.service_id
         JOIN ({trip_planned_duration}) s ON s.trip_id = t.trip_id
         WHERE TRY_CAST(trim(t.direction_id) AS BIGINT) IS NOT NULL),
both_kinds AS (SELECT cod_linha, sentido, start, 0 AS planned, 1 AS ran FROM run
               UNION ALL SELECT cod_linha, sentido, start, 1, 0 FROM plan),
hours AS (SELECT cod_linha, sentido, (start - INTERVAL 4 HOUR)::DATE AS data, hour(start)::INTEGER AS hh,
                 sum(planned)::BIGINT AS viagens_planejadas, sum(ran)::BIGINT AS viagens_realizadas
          FROM both_kinds GROUP BY ALL)
SELECT *, viagens_realizadas / nullif(viagens_planejadas, 0)::DOUBLE AS cumprimento
FROM hours WHERE data IN (SELECT data FROM hours WHERE viagens_realizadas > 0)
