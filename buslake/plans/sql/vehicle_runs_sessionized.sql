-- Each vehicle's runs, broken by gaps over 600 s or a change of line or direction.
WITH t AS (SELECT DISTINCT prefixo, ts_utc, cod_linha, sentido FROM ({_fixes}) f),
m AS (SELECT *, lag(ts_utc) OVER w AS pts, lag(cod_linha) OVER w AS pc, lag(sentido) OVER w AS ps
      FROM t WINDOW w AS (PARTITION BY prefixo ORDER BY ts_utc, cod_linha NULLS FIRST, sentido NULLS FIRST)),
n AS (SELECT *, sum(CASE WHEN pts IS NULL OR epoch_us(ts_utc) - epoch_us(pts) > 600000000
                          OR pc IS DISTINCT FROM cod_linha OR ps IS DISTINCT FROM sentido THEN 1 ELSE 0 END)
                 OVER (PARTITION BY prefixo ORDER BY ts_utc, cod_linha NULLS FIRST, sentido NULLS FIRST
                       ROWS UNBOUNDED PRECEDING) AS run
      FROM m)
SELECT prefixo, min(ts_utc) AS inicio, max(ts_utc) AS fim, min(cod_linha) AS cod_linha, min(sentido) AS sentido,
       count(*) AS n_fixes
FROM n GROUP BY prefixo, run
