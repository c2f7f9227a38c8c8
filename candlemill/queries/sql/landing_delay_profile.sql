WITH firsts AS (
    SELECT data_pregao,
           date_diff('second', data_pregao::TIMESTAMP, min(try_cast(data_extracao AS TIMESTAMP)))
               AS delay
    FROM $keyed_rows
    WHERE strftime(try_cast(data_extracao AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = data_extracao
    GROUP BY ticker, data_pregao
)
SELECT data_pregao, count(*) AS tickers, count(*) FILTER (delay >= 172800) AS late,
       list(delay ORDER BY delay)[(tickers + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(99 * tickers + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds
FROM firsts GROUP BY data_pregao
