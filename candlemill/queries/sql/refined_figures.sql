-- The refined table of a relation named bars. Closes are added in day order.
SELECT data_pregao, ticker, open AS preco_abertura, close AS preco_fechamento,
       high AS preco_maximo, low AS preco_minimo, volume AS volume_negociado,
       round(moving_mean::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS media_movel_5d,
       round(change::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS variacao_diaria_pct,
       round((high - low)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS amplitude_diaria,
       ano_mes,
       round(month_mean::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS media_fechamento_mes,
       round(month_high::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS maximo_mes,
       round(month_low::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS minimo_mes,
       volume_total_mes, qtd_pregoes_mes, data_pregao::VARCHAR AS data_particao
FROM (
    SELECT *, (close - open) / nullif(open, 0) * 100 AS change,
           list_avg(list(close) OVER (PARTITION BY ticker ORDER BY data_pregao ROWS 4 PRECEDING))
               AS moving_mean
    FROM bars
) JOIN (
    SELECT ticker, ano_mes, list_avg(list(close ORDER BY data_pregao)) AS month_mean,
           max(high) AS month_high, min(low) AS month_low,
           sum(volume)::BIGINT AS volume_total_mes, count(*) AS qtd_pregoes_mes
    FROM bars GROUP BY ALL
) USING (ticker, ano_mes)
