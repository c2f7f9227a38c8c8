WITH refined AS $refine_all
SELECT data_pregao, ticker, preco_fechamento AS close, media_movel_5d
FROM (
    SELECT ticker, unnest((SELECT list(DISTINCT data_pregao) FROM refined)) AS data_pregao
    FROM (SELECT DISTINCT ticker FROM refined)
) LEFT JOIN refined USING (data_pregao, ticker)
