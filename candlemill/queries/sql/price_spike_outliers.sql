SELECT ticker, data_pregao, close, month_median,
       median(abs(close - month_median)) OVER month AS month_mad,
       (close - month_median) / month_mad AS score
FROM (SELECT *, median(close) OVER (PARTITION BY ticker, ano_mes) AS month_median FROM $bars)
WINDOW month AS (PARTITION BY ticker, ano_mes)
QUALIFY count(*) OVER month >= 10 AND month_mad > 0 AND abs(close - month_median) > 10 * month_mad
