SELECT ticker, media_variacao, maior_preco, menor_preco, months, company, last_close, change_pct,
       direction
FROM $ticker_summary
JOIN (SELECT ticker, count(DISTINCT ano_mes) AS months FROM $bars GROUP BY ticker) USING (ticker)
JOIN $period_performance USING (ticker)
