-- Rows of each published indicator table.
SELECT 'frota_ativa_hora' AS kpi, count(*) AS linhas FROM ({kpi_active_fleet}) a
UNION ALL SELECT 'intensidade_telemetria_hora', count(*) FROM ({kpi_telemetry_intensity}) b
UNION ALL SELECT 'cobertura_operacional_hora', count(*) FROM ({kpi_operating_coverage}) c
UNION ALL SELECT 'perfil_operacao_periodo', count(*) FROM ({kpi_period_profile}) d
