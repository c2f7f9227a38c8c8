WITH RECURSIVE series AS MATERIALIZED $numbered_bars,
smoothed AS (
    SELECT ticker, number, data_pregao, close, close AS fast, close AS slow, 0::DOUBLE AS signal
    FROM series WHERE number = 1
    UNION ALL
    SELECT b.ticker, b.number, b.data_pregao, b.close,
           fast + (b.close - fast) * 2 / 13 AS next_fast,
           slow + (b.close - slow) * 2 / 27 AS next_slow,
           signal + (next_fast - next_slow - signal) * 2 / 10
    FROM smoothed s JOIN series b ON b.ticker = s.ticker AND b.number = s.number + 1
)
SELECT ticker, data_pregao, close, fast AS ema_12, slow AS ema_26, fast - slow AS macd,
       signal AS macd_signal
FROM smoothed
