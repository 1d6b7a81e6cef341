-- Distinct vehicles, records and first and last local time per line hour and day type.
SELECT dt, hh, cod_linha, letreiro_origem, letreiro_destino, sentido, dia_semana, tipo_dia, periodo_dia,
       count(DISTINCT prefixo) AS qtd_veiculos_distintos, count(*) AS qtd_registros,
       min(ts_local) AS primeira_posicao_local, max(ts_local) AS ultima_posicao_local
FROM ({enrich_positions}) e
GROUP BY ALL
