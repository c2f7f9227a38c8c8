WITH daily AS $export_daily_view, cards AS $period_performance
SELECT 'price' AS panel, ticker, data_pregao::VARCHAR AS label, preco_fechamento AS value FROM daily
UNION ALL
SELECT 'range', ticker, data_pregao::VARCHAR, amplitude_diaria FROM daily
QUALIFY dense_rank() OVER (ORDER BY data_pregao DESC) <= 20
UNION ALL SELECT DISTINCT 'monthly', ticker, ano_mes, media_fechamento_mes FROM daily
UNION ALL SELECT 'last_close', ticker, 'all', last_close FROM cards
UNION ALL SELECT 'performance', ticker, 'all', change_pct FROM cards
UNION ALL SELECT 'change', ticker, 'all', avg(variacao_diaria_pct) FROM daily GROUP BY ticker
UNION ALL SELECT 'volume', ticker, 'all', sum(volume_negociado) / 1e6 FROM daily GROUP BY ticker
