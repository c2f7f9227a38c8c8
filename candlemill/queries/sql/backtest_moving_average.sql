WITH priced AS (
    SELECT ticker, data_pregao, if(open > 0, open, close) AS price,
           row_number() OVER by_day AS number,
           arg_max(close, data_pregao) OVER (PARTITION BY ticker) AS latest_close,
           list(close) OVER (by_day ROWS 4 PRECEDING) AS closes,
           round(close::VARCHAR::DECIMAL(38, 18), 4) AS level
    FROM $bars WHERE close > 0
    WINDOW by_day AS (PARTITION BY ticker ORDER BY data_pregao)
),
runs AS (
    SELECT ticker, min(number) AS first_bar, max(number) AS last_bar
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY ticker ORDER BY number) AS run
        FROM priced
        WHERE level > round(
            (list_reduce(closes, lambda a, b: a + b) / len(closes))::VARCHAR::DECIMAL(38, 18), 4)
    )
    GROUP BY ticker, run
),
trades AS (
    SELECT runs.ticker, bought.data_pregao AS entry_date, bought.price AS entry_price,
           sold.data_pregao AS exit_date, coalesce(sold.price, bought.latest_close) AS exit_price
    FROM runs
    JOIN priced bought ON bought.ticker = runs.ticker AND bought.number = first_bar + 1
    LEFT JOIN priced sold ON sold.ticker = runs.ticker AND sold.number = last_bar + 2
)
SELECT *, product(exit_price / entry_price) OVER so_far AS equity,
       exit_price / first(entry_price) OVER so_far AS hold_equity
FROM trades
WINDOW so_far AS (PARTITION BY ticker ORDER BY entry_date)
