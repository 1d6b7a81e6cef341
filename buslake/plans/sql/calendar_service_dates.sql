-- Dates each service runs between its start and end dates.
SELECT service_id, CAST(d AS DATE) AS data FROM (
    SELECT *, try_strptime(start_date, '%Y%m%d') AS a, try_strptime(end_date, '%Y%m%d') AS b FROM gtfs_calendar) c,
    LATERAL unnest(generate_series(c.a, c.b, INTERVAL 1 DAY)) AS g(d)
WHERE c.a IS NOT NULL AND c.b IS NOT NULL AND c.a <= c.b
  AND CASE isodow(d) WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday WHEN 4 THEN thursday
                     WHEN 5 THEN friday WHEN 6 THEN saturday ELSE sunday END = '1'
