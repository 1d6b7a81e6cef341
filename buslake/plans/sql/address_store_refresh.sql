-- The address store after two runs: one lookup where the first found an address, else two.
SELECT c.stop_lat, c.stop_lon, CASE WHEN ok THEN 1 ELSE 2 END::BIGINT AS consultas, ok AS resolvido,
       endereco_logradouro, endereco_bairro, endereco_cidade, endereco_uf, endereco_cep
FROM (SELECT d.stop_lat, d.stop_lon,
             coalesce(json_valid(r.response) AND json_type(CASE WHEN json_valid(r.response) THEN r.response END, '$.address') = 'OBJECT', false) AS ok
      FROM ({distinct_coordinates}) d
      LEFT JOIN (SELECT DISTINCT * FROM geocoder_responses) r ON r.stop_lat = d.stop_lat AND r.stop_lon = d.stop_lon) c
JOIN ({reverse_geocode_batch}) a ON a.stop_lat = c.stop_lat AND a.stop_lon = c.stop_lon
