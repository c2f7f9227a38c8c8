WITH keyed AS $keyed_rows,
firsts AS (SELECT ticker, data_pregao, min(data_extracao) AS first_landed FROM keyed GROUP BY ALL),
known AS (
    SELECT f.ticker, f.data_pregao, k.data_pregao AS day,
           arg_max_null(k.close, (k.data_extracao, k.date)) AS close
    FROM firsts f JOIN keyed k
      ON k.ticker = f.ticker AND k.data_pregao <= f.data_pregao
     AND k.data_extracao <= f.first_landed
    GROUP BY ALL
),
back_then AS (
    SELECT ticker, data_pregao, arg_max(close, day) AS close_then,
           list_avg(list(close ORDER BY day)[-5:]) AS mean
    FROM known WHERE close IS NOT NULL
    GROUP BY ticker, data_pregao HAVING max(day) = data_pregao
)
SELECT ticker, data_pregao, first_landed, close_then,
       round(mean::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS average_then,
       preco_fechamento AS close_now, media_movel_5d AS average_now
FROM $refine_all
JOIN firsts USING (ticker, data_pregao)
LEFT JOIN back_then USING (ticker, data_pregao)
