-- Rows per written hourly partition.
SELECT dt, hh, count(*) AS linhas FROM ({positions}) p GROUP BY ALL
