SELECT ano_mes, ticker, media_fechamento_mes
FROM (SELECT DISTINCT strftime(data_pregao, '%Y-%m') AS ano_mes, ticker FROM $price_series_grid)
LEFT JOIN $monthly_comparison USING (ano_mes, ticker)
