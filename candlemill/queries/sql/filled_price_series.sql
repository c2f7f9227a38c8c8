WITH bars AS $bars,
days AS (
    SELECT ticker, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT ticker, min(data_pregao) AS first_day, max(max(data_pregao)) OVER () AS last_day
        FROM bars GROUP BY ticker
    )
)
SELECT days.ticker, day AS calendar_date, close, data_pregao AS source_date,
       (day - data_pregao)::INT AS age_days
FROM days ASOF JOIN bars ON days.ticker = bars.ticker AND day >= data_pregao
