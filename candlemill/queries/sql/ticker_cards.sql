SELECT ticker, last_date, round(close::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS last_close,
       last_moving_average, round(high::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS period_high,
       round(low::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS period_low,
       round(millions::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS mean_volume_millions, mean_change
FROM (
    SELECT ticker, max(data_pregao) AS last_date, arg_max(preco_fechamento, data_pregao) AS close,
           arg_max(media_movel_5d, data_pregao) AS last_moving_average, max(preco_maximo) AS high,
           min(preco_minimo) AS low, avg(volume_negociado) / 1e6 AS millions
    FROM $refine_all GROUP BY ticker
) JOIN $mean_changes USING (ticker)
