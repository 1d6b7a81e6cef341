-- Stops, and stops with a street, per city and neighbourhood.
SELECT endereco_cidade, endereco_bairro, count(*) AS paradas,
       count(*) FILTER (WHERE endereco_logradouro IS NOT NULL AND endereco_logradouro <> '') AS com_logradouro
FROM ({stops_address_enrichment}) s GROUP BY ALL
