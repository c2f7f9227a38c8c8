WITH changes AS (
    SELECT ticker, ano_mes, (ano_mes || '-01')::DATE AS month,
           arg_min(close, data_pregao) AS earliest,
           (arg_max(close, data_pregao) - earliest) / earliest * 100 AS change,
           round(change::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS change_pct
    FROM $bars WHERE close > 0 GROUP BY ticker, ano_mes HAVING count(*) >= 2
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY change_pct DESC) AS month_rank,
           count(*) OVER (PARTITION BY month) AS tickers
    FROM changes
)
SELECT r.ticker, r.ano_mes, r.change_pct, r.month_rank,
       (1 + 10 * (r.month_rank - 1) // r.tickers)::INT AS decile, p.month_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.ticker = r.ticker AND p.month + INTERVAL 1 MONTH = r.month
