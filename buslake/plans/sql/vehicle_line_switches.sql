-- Vehicles on two or more lines in one collection date, lines sorted.
SELECT dt, prefixo, list_sort(list(DISTINCT cod_linha)) AS linhas, count(DISTINCT cod_linha) AS n_linhas
FROM ({positions}) p WHERE prefixo IS NOT NULL AND cod_linha IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT cod_linha) >= 2
