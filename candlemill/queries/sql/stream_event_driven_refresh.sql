SELECT ticker, ano_mes, notices, last_notice, coalesce(qtd_pregoes_mes, 0) AS qtd_pregoes_mes,
       media_fechamento_mes, volume_total_mes
FROM (
    SELECT ticker, data_particao[:7] AS ano_mes, count(*) AS notices, max(event_time) AS last_notice
    FROM $file_notices GROUP BY ALL
) LEFT JOIN $monthly_comparison USING (ticker, ano_mes)
