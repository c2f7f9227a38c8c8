WITH classed AS (
    SELECT data_extracao[:10] AS landing_day,
           CASE WHEN ticker IS NULL OR date IS NULL
                     OR try_cast(date[:10] AS DATE)::VARCHAR IS DISTINCT FROM date[:10]
                THEN 'no_key'
                WHEN row_number() OVER (PARTITION BY ticker, date, data_extracao) > 1
                THEN 'repeated'
                WHEN rank() OVER (
                    PARTITION BY ticker, date[:10] ORDER BY data_extracao DESC, date DESC) > 1
                THEN 'superseded'
                WHEN isfinite(close) THEN 'refined' ELSE 'no_close' END AS class
    FROM raw_bars
)
SELECT landing_day, count(*) AS landed, count(*) FILTER (class = 'no_key') AS no_key,
       count(*) FILTER (class = 'repeated') AS repeated,
       count(*) FILTER (class = 'superseded') AS superseded,
       count(*) FILTER (class = 'no_close') AS no_close,
       count(*) FILTER (class = 'refined') AS refined
FROM classed GROUP BY landing_day
