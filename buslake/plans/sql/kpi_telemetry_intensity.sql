-- Indicator 2: fleet, records and records per vehicle per summary row.
SELECT dt, hh, cod_linha, sentido, letreiro_origem, letreiro_destino, dia_semana, tipo_dia, periodo_dia,
       qtd_veiculos_distintos AS frota_ativa, qtd_registros, registros_por_veiculo
FROM ({enrich_summary}) s
