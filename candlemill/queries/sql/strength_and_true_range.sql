WITH RECURSIVE steps AS MATERIALIZED (
    SELECT ticker, number, data_pregao,
           lag(close) OVER (PARTITION BY ticker ORDER BY number) AS previous,
           greatest(close - previous, 0) AS gain, greatest(previous - close, 0) AS loss,
           greatest(high, low, close, previous) - least(high, low, close, previous) AS span
    FROM $numbered_bars
),
smoothed AS (
    SELECT ticker, max(number) AS number, avg(gain) AS gain, avg(loss) AS loss, avg(span) AS span
    FROM steps WHERE number BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT b.ticker, b.number, (13 * s.gain + b.gain) / 14, (13 * s.loss + b.loss) / 14,
           (13 * s.span + b.span) / 14
    FROM smoothed s JOIN steps b ON b.ticker = s.ticker AND b.number = s.number + 1
)
SELECT ticker, data_pregao, if(s.gain + s.loss = 0, 50, 100 * s.gain / (s.gain + s.loss)) AS rsi,
       s.span AS atr
FROM steps LEFT JOIN smoothed s USING (ticker, number)
