-- Address fields for every distinct loaded stop coordinate; no answer gives NULLs.
SELECT c.stop_lat, c.stop_lon, a.endereco_logradouro, a.endereco_bairro, a.endereco_cidade,
       a.endereco_uf, a.endereco_cep
FROM ({distinct_coordinates}) c
LEFT JOIN (SELECT DISTINCT * FROM ({address_fields}) x) a
  ON c.stop_lat = a.stop_lat AND c.stop_lon = a.stop_lon
