SELECT data_pregao,
       max(close) FILTER (ticker = 'ZUVAQ3') AS zuvaq3,
       max(close) FILTER (ticker = 'KELMU4') AS kelmu4,
       max(close) FILTER (ticker = 'TIVOQ3') AS tivoq3,
       max(close) FILTER (ticker = 'DRUXE4') AS druxe4,
       max(close) FILTER (ticker = 'OMBEK11') AS ombek11
FROM $bars GROUP BY data_pregao
