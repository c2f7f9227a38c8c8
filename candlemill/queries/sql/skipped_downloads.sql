SELECT DISTINCT download_id, ticker, fetched_at,
       CASE WHEN bars IS NULL THEN 'failed' WHEN len(bars) = 0 THEN 'empty'
            ELSE 'out_of_range' END AS reason
FROM downloads JOIN symbols ON ticker = replace(symbol, '.SA', '')
WHERE download_id NOT IN (
    SELECT download_id FROM (SELECT download_id, fetched_at, unnest(bars) AS entry FROM downloads)
    WHERE fetched_at::DATE - entry.date::DATE BETWEEN 1 AND 30
)
