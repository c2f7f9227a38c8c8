SELECT ticker, data_pregao, if(short_average > long_average, 'up', 'down') AS direction, close,
       short_average, long_average
FROM (
    SELECT *, round(list_avg(closes[16:])::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS short_average,
           round(list_avg(closes)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS long_average
    FROM $twenty_closes
)
WHERE short_average <> long_average
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY data_pregao)
