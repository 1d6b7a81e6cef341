-- Indicator 4: unweighted means over summary rows per line, headsigns, day type and period.
SELECT cod_linha, sentido, letreiro_origem, letreiro_destino, tipo_dia, periodo_dia,
       avg(qtd_veiculos_distintos::DOUBLE) AS frota_media, avg(registros_por_veiculo) AS intensidade_media,
       avg(duracao_operacao_min::DOUBLE) AS duracao_media_min
FROM ({enrich_summary}) s
GROUP BY ALL
