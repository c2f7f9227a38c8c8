SELECT ticker, data_pregao, close, count(*) OVER past AS window_bars,
       max(close) OVER past AS year_high, min(close) OVER past AS year_low,
       arg_max(data_pregao, (close, data_pregao)) OVER past AS high_date,
       coalesce(close > year_high, false) AS new_high, coalesce(close < year_low, false) AS new_low
FROM $bars
WINDOW past AS (
    PARTITION BY ticker ORDER BY data_pregao
    RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
