WITH ends AS (
    SELECT ticker, min(data_pregao) AS first_date, max(data_pregao) AS last_date,
           arg_min(close, data_pregao) AS earliest, arg_max(close, data_pregao) AS latest,
           (latest - earliest) / nullif(earliest, 0) * 100 AS change
    FROM $bars GROUP BY ticker
)
SELECT ticker, company, first_date, last_date,
       round(latest::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS last_close,
       round(change::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS change_pct,
       abs(change_pct) AS abs_change_pct, if(change_pct >= 0, 'up', 'down') AS direction
FROM ends LEFT JOIN symbols USING (ticker)
