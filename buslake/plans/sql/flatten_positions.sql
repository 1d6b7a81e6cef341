-- One row per vehicle of each line of each valid .json file, with the file path.
SELECT path, dt, hh, hr, cod_linha, letreiro_origem, letreiro_destino, sentido, prefixo, acessivel,
       ts_posicao, lat, lon
FROM ({_landed_vehicles}) v
