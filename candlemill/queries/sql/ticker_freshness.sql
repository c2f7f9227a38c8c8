WITH quoted AS (
    SELECT ticker, count(*) AS quotes, max(data_pregao) AS last_date,
           (max(max(session)) OVER () - max(session))::INT AS days_behind,
           quotes / (max(session) - min(session) + 1) AS coverage
    FROM $session_bars GROUP BY ticker
)
SELECT ticker, symbols.ticker IS NOT NULL AS monitored, coalesce(quotes, 0) AS bars, last_date,
       days_behind, coverage,
       CASE WHEN bars = 0 THEN 'no_data' WHEN days_behind = 0 THEN 'current' ELSE 'stale' END
           AS status
FROM symbols FULL JOIN quoted USING (ticker)
