-- Files and landing delays per collector and collection date.
SELECT collector, dt, count(*) AS arquivos, count(*) FILTER (WHERE atraso_s > 600) AS atrasados,
       max(atraso_s) AS atraso_max_s
FROM (SELECT split_part(path, '/', 1) AS collector, strftime(collected_at, '%Y-%m-%d') AS dt,
             (epoch_us(modified_at) - epoch_us(collected_at + INTERVAL 3 HOUR)) // 1000000 AS atraso_s
      FROM (SELECT DISTINCT path, collected_at, modified_at FROM position_snapshots) f) d
GROUP BY ALL
