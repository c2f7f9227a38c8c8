SELECT ticker, data_pregao, close, lag(close) OVER series AS previous_close,
       (data_pregao - lag(data_pregao) OVER series)::INT AS days_since,
       (close / previous_close - 1) * 100 AS return_pct, ln(close / previous_close) AS log_return,
       if(open > 0, (open / previous_close - 1) * 100, NULL) AS overnight_pct,
       100 * close / first(close) OVER series AS rebased
FROM $bars WHERE close > 0
WINDOW series AS (PARTITION BY ticker ORDER BY data_pregao)
