SELECT DISTINCT ticker, ano_mes, media_fechamento_mes, maximo_mes, minimo_mes, volume_total_mes,
       qtd_pregoes_mes
FROM $refine_all ORDER BY ticker, ano_mes
