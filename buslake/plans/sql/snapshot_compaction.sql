-- Distinct landed files, their characters and collection times by hour of collection.
SELECT strftime(collected_at, '%Y-%m-%d') AS dt, strftime(collected_at, '%H') AS hh, count(*) AS snapshots,
       sum(length(payload))::BIGINT AS caracteres, min(collected_at) AS primeira_coleta, max(collected_at) AS ultima_coleta
FROM (SELECT path, any_value(collected_at) AS collected_at, any_value(payload) AS payload
      FROM position_snapshots GROUP BY path) f
GROUP BY 1, 2
