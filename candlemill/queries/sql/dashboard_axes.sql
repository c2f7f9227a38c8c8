SELECT axis, label, row_number() OVER (PARTITION BY axis ORDER BY label) AS position,
       count(*) AS bars, min(data_pregao) AS first_date, max(data_pregao) AS last_date
FROM (
    SELECT data_pregao, unnest(['ticker', 'day', 'month', 'all']) AS axis,
           unnest([ticker, data_pregao::VARCHAR, ano_mes, 'all']) AS label
    FROM $bars
)
GROUP BY axis, label
