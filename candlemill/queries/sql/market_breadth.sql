SELECT data_pregao, count(*) AS bars,
       count(*) FILTER (variacao_diaria_pct > 0) AS advancing,
       count(*) FILTER (variacao_diaria_pct < 0) AS declining,
       count(*) FILTER (variacao_diaria_pct = 0) AS unchanged,
       count(*) FILTER (variacao_diaria_pct IS NULL) AS undefined,
       count(*) FILTER (
           round(preco_fechamento::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE > media_movel_5d
       ) AS above_average,
       sum(advancing - declining) OVER (ORDER BY data_pregao)::BIGINT AS advance_decline_line
FROM $refine_all GROUP BY data_pregao
