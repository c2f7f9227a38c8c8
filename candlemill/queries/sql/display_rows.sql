-- Bars as the dashboard's table shows them.
SELECT ticker, data_pregao,
       round(preco_fechamento::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS close,
       round(preco_abertura::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS open,
       round(preco_maximo::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS high,
       round(preco_minimo::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS low,
       if(variacao_diaria_pct >= 0, 'up', 'down') AS direction,
       abs(variacao_diaria_pct) AS abs_change_pct, media_movel_5d,
       round((volume_negociado / 1e6)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS volume_millions
FROM $refine_all
