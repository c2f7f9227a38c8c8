SELECT data_particao, ticker, coalesce(written, 0) AS landings, coalesce(announced, 0) AS notices,
       CASE WHEN landings = notices THEN 'matched' WHEN landings > notices THEN 'unannounced'
            ELSE 'orphan' END AS status
FROM (SELECT data_particao, ticker, count(*) AS written FROM $landings GROUP BY ALL)
FULL JOIN (
    SELECT data_particao, ticker, count(*) AS announced
    FROM $file_notices WHERE event_time >= '2025-02-01' GROUP BY ALL
) USING (data_particao, ticker)
