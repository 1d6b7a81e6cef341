-- Indicator 1: distinct vehicles per summary row.
SELECT dt, hh, cod_linha, sentido, letreiro_origem, letreiro_destino, dia_semana, tipo_dia, periodo_dia,
       qtd_veiculos_distintos AS frota_ativa
FROM ({line_hour_summary}) s
