WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY data_pregao) AS peak,
           (1 - close / peak) * 100 AS drawdown
    FROM $bars WHERE close > 0
),
worst AS (
    SELECT ticker, drawdown, peak, if(drawdown > 0, data_pregao, NULL) AS trough_date FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, data_pregao) = 1
)
SELECT ticker, w.drawdown AS drawdown_pct,
       max(data_pregao) FILTER (data_pregao < trough_date AND close = w.peak) AS peak_date,
       trough_date,
       min(data_pregao) FILTER (data_pregao > trough_date AND close >= w.peak) AS recovery_date
FROM worst w JOIN falls USING (ticker)
GROUP BY ticker, w.drawdown, trough_date
