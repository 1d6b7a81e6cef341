-- Each vehicle's latest fix: greatest time, then path, lat, lon, NULLs smallest.
SELECT prefixo, ts_utc, cod_linha, sentido, lat, lon, path FROM (
    SELECT *, row_number() OVER (PARTITION BY prefixo ORDER BY ts_utc DESC, path DESC, lat DESC NULLS LAST,
                                 lon DESC NULLS LAST, cod_linha DESC NULLS LAST, sentido DESC NULLS LAST) AS r
    FROM (SELECT *, TRY_CAST(ts_posicao AS TIMESTAMP) AS ts_utc FROM ({_file_positions}) p) x
    WHERE prefixo IS NOT NULL AND ts_utc IS NOT NULL) y
WHERE r = 1
