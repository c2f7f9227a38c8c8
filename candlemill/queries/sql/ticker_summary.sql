SELECT ticker, mean_change AS media_variacao, period_high AS maior_preco, period_low AS menor_preco,
       row_number() OVER (ORDER BY mean_change DESC NULLS LAST, ticker) AS position
FROM $ticker_cards
