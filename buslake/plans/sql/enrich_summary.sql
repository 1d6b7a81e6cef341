-- Summary rows with records per vehicle and minute boundaries crossed.
SELECT *, CASE WHEN qtd_veiculos_distintos > 0
               THEN qtd_registros::DOUBLE / qtd_veiculos_distintos END AS registros_por_veiculo,
       date_diff('minute', date_trunc('minute', primeira_posicao_local),
                 date_trunc('minute', ultima_posicao_local)) AS duracao_operacao_min
FROM ({line_hour_summary}) s
