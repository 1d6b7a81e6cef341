-- Five address fields of each stored geocoder answer.
SELECT stop_lat, stop_lon,
       coalesce(nullif(a.road, ''), nullif(a.pedestrian, ''), a.footway) AS endereco_logradouro,
       coalesce(nullif(a.suburb, ''), a.neighbourhood) AS endereco_bairro,
       coalesce(nullif(a.city, ''), nullif(a.town, ''), a.village) AS endereco_cidade,
       a.state AS endereco_uf, a.postcode AS endereco_cep
FROM (SELECT stop_lat, stop_lon,
             CASE WHEN json_valid(response) THEN json_transform(response,
                 '{"address":{"road":"VARCHAR","pedestrian":"VARCHAR","footway":"VARCHAR","suburb":"VARCHAR","neighbourhood":"VARCHAR","city":"VARCHAR","town":"VARCHAR","village":"VARCHAR","state":"VARCHAR","postcode":"VARCHAR"}}').address END AS a
      FROM geocoder_responses) r
