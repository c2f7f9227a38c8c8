SELECT ticker, data_pregao, preco_fechamento, media_movel_5d,
       row_number() OVER (ORDER BY data_pregao DESC)::INT AS position
FROM $refine_all WHERE ticker = 'ZUVAQ3' QUALIFY position <= 10
