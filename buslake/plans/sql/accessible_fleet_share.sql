-- Distinct vehicles and those ever reported accessible per line and date.
SELECT dt, cod_linha, count(*) AS veiculos, count(*) FILTER (WHERE acc) AS acessiveis,
       (count(*) FILTER (WHERE acc))::DOUBLE / count(*) AS fracao
FROM (SELECT dt, cod_linha, prefixo, bool_or(coalesce(acessivel, false)) AS acc
      FROM ({positions}) p WHERE prefixo IS NOT NULL GROUP BY ALL) v
GROUP BY ALL
