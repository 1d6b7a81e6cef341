-- Every loaded stop with the five address fields of its coordinate.
SELECT s.*, a.endereco_logradouro, a.endereco_bairro, a.endereco_cidade, a.endereco_uf, a.endereco_cep
FROM ({gtfs_stops_load}) s
LEFT JOIN ({reverse_geocode_batch}) a ON s.stop_lat = a.stop_lat AND s.stop_lon = a.stop_lon
