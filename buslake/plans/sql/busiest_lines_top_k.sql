-- The ten lines with most records per collection date.
SELECT dt, posicao::INTEGER AS posicao, cod_linha, registros FROM (
    SELECT dt, cod_linha, count(*) AS registros,
           row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, cod_linha) AS posicao
    FROM ({positions}) p WHERE cod_linha IS NOT NULL GROUP BY dt, cod_linha) r
WHERE posicao <= 10
