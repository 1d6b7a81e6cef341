-- Hours seen, records, lines and first and last local fix per vehicle and date.
SELECT dt, prefixo, count(DISTINCT hh) AS horas, count(*) AS registros, count(DISTINCT cod_linha) AS linhas,
       min(ts_local) AS primeira_local, max(ts_local) AS ultima_local
FROM ({enrich_positions}) e WHERE prefixo IS NOT NULL GROUP BY ALL
