SELECT data_pregao::VARCHAR AS date, open, high, low, close, volume, ticker,
       (fetched_at::VARCHAR)[:19] AS data_extracao, data_pregao::VARCHAR AS data_particao
FROM $unpivot_wide_extracts
JOIN (SELECT DISTINCT extract_id, fetched_at FROM wide_extracts) USING (extract_id)
QUALIFY row_number() OVER (
    PARTITION BY ticker, data_pregao ORDER BY fetched_at DESC, extract_id DESC, line_no DESC) = 1
