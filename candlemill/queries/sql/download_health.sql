WITH requests AS (
    SELECT DISTINCT ON (download_id) fetched_at::DATE AS run_day,
           replace(symbol, '.SA', '') AS ticker, bars
    FROM downloads
),
tries AS (
    SELECT run_day, ticker, count(*) AS made, count(*) FILTER (bars IS NULL) AS lost
    FROM requests GROUP BY ALL
),
entries AS (
    SELECT run_day, ticker, count(DISTINCT entry.date::DATE) FILTER (usable) AS days,
           count(*) FILTER (usable IS NOT TRUE) AS strays
    FROM (
        SELECT *, run_day - entry.date::DATE BETWEEN 1 AND 30 AS usable
        FROM (SELECT run_day, ticker, unnest(bars) AS entry FROM requests)
    )
    GROUP BY ALL
)
SELECT run_day, ticker, coalesce(made, 0) AS attempts, coalesce(lost, 0) AS failed,
       coalesce(days, 0) AS usable_days, coalesce(strays, 0) AS stray_entries,
       CASE WHEN attempts = 0 THEN 'missing' WHEN failed = attempts THEN 'failed'
            WHEN usable_days = 0 THEN 'empty' ELSE 'ok' END AS status
FROM (SELECT ticker, unnest((SELECT list(DISTINCT run_day) FROM requests)) AS run_day FROM symbols)
LEFT JOIN tries USING (run_day, ticker)
LEFT JOIN entries USING (run_day, ticker)
