-- Flat positions with both partition values, as stored in Silver.
SELECT dt, hh, hr, cod_linha, letreiro_origem, letreiro_destino, sentido, prefixo, acessivel,
       ts_posicao, lat, lon
FROM ({flatten_positions}) f
WHERE dt IS NOT NULL AND hh IS NOT NULL
