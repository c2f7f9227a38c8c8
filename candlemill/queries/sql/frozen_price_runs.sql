SELECT ticker, min(data_pregao) AS first_date, max(data_pregao) AS last_date, close,
       count(*) AS bars, sum(volume)::BIGINT AS total_volume, bool_or(latest) AS ongoing
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY ticker, close ORDER BY number) AS run,
           number = max(number) OVER (PARTITION BY ticker) AS latest
    FROM $numbered_bars
)
GROUP BY ticker, close, run HAVING bars >= 5
