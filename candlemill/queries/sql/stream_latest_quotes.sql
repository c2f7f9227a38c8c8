SELECT ticker, data_pregao, close, volume, data_extracao,
       lag(close) OVER (PARTITION BY ticker ORDER BY data_pregao) AS previous_close, media_movel_5d
FROM $bars JOIN $refine_all USING (ticker, data_pregao)
QUALIFY data_pregao = max(data_pregao) OVER (PARTITION BY ticker)
