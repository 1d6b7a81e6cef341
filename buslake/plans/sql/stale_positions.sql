-- Positions without a fix time, stale or future-dated, per collection hour and line.
SELECT dt, hh, cod_linha, count(*) AS registros, count(*) FILTER (WHERE ts_local IS NULL) AS sem_horario,
       count(*) FILTER (WHERE ts_local < collected_at - INTERVAL 300 SECOND) AS antigas,
       count(*) FILTER (WHERE ts_local > collected_at) AS futuras,
       max((epoch_us(collected_at) - epoch_us(ts_local)) // 1000000) AS atraso_max_s
FROM (SELECT *, TRY_CAST(ts_posicao AS TIMESTAMP) - INTERVAL 3 HOUR AS ts_local FROM ({_file_positions}) p) x
GROUP BY ALL
