-- Indicator 3: fleet and operating span per summary row.
SELECT dt, hh, cod_linha, sentido, letreiro_origem, letreiro_destino, dia_semana, tipo_dia, periodo_dia,
       qtd_veiculos_distintos AS frota_ativa, duracao_operacao_min
FROM ({enrich_summary}) s
