-- Day type of each calendar service from its seven flags.
SELECT service_id,
       CASE WHEN f = [1,1,1,1,1,0,0] THEN 'Dia útil' WHEN f = [0,0,0,0,0,1,0] THEN 'Sábado'
            WHEN f = [0,0,0,0,0,0,1] THEN 'Domingo' ELSE 'Outro' END AS tipo_dia
FROM (SELECT service_id,
             [TRY_CAST(trim(monday) AS INT), TRY_CAST(trim(tuesday) AS INT), TRY_CAST(trim(wednesday) AS INT),
              TRY_CAST(trim(thursday) AS INT), TRY_CAST(trim(friday) AS INT), TRY_CAST(trim(saturday) AS INT),
              TRY_CAST(trim(sunday) AS INT)] AS f
      FROM gtfs_calendar) c
