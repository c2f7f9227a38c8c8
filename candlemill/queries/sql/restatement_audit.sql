SELECT ticker, data_extracao, count(previous) AS compared, count(ratio) AS restated,
       min(data_pregao) FILTER (close <> previous) AS first_day,
       max(data_pregao) FILTER (close <> previous) AS last_day,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio, median(ratio) AS median_ratio
FROM (
    SELECT *, lag(close) OVER (PARTITION BY ticker, data_pregao ORDER BY data_extracao) AS previous,
           if(close <> previous, close / previous, NULL) AS ratio
    FROM $all_versions WHERE close > 0
)
GROUP BY ticker, data_extracao HAVING restated > 0
