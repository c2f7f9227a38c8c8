SELECT data_pregao, ticker, strftime(data_pregao, '%m-%d') AS label, amplitude_diaria
FROM $price_series_grid LEFT JOIN $refine_all USING (data_pregao, ticker)
QUALIFY dense_rank() OVER (ORDER BY data_pregao DESC) <= 20
