-- Positions with UTC and local fix time, minute label, weekday, day type and day period.
SELECT dt, hh, cod_linha, letreiro_origem, letreiro_destino, sentido, prefixo, acessivel, ts_posicao,
       lat, lon, ts_utc, ts_local,
       strftime(ts_local, '%H:%M') AS minuto_local,
       CAST(dayofweek(ts_local) AS VARCHAR) AS dia_semana_num,
       CASE dayofweek(ts_local) WHEN 0 THEN 'Domingo' WHEN 1 THEN 'Segunda' WHEN 2 THEN 'Terça'
            WHEN 3 THEN 'Quarta' WHEN 4 THEN 'Quinta' WHEN 5 THEN 'Sexta' WHEN 6 THEN 'Sábado'
            ELSE 'Desconhecido' END AS dia_semana,
       CASE WHEN ts_local IS NULL THEN 'Desconhecido' WHEN dayofweek(ts_local) = 0 THEN 'Domingo'
            WHEN dayofweek(ts_local) = 6 THEN 'Sábado' ELSE 'Dia útil' END AS tipo_dia,
       CASE WHEN TRY_CAST(trim(hh) AS INTEGER) BETWEEN 5 AND 11 THEN 'Manhã'
            WHEN TRY_CAST(trim(hh) AS INTEGER) BETWEEN 12 AND 17 THEN 'Tarde'
            WHEN TRY_CAST(trim(hh) AS INTEGER) BETWEEN 18 AND 23 THEN 'Noite'
            ELSE 'Madrugada' END AS periodo_dia
FROM (SELECT *, TRY_CAST(ts_posicao AS TIMESTAMP) AS ts_utc,
             TRY_CAST(ts_posicao AS TIMESTAMP) - INTERVAL 3 HOUR AS ts_local
      FROM ({positions}) p) t
