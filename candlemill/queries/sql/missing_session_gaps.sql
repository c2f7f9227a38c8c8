WITH bars AS $bars
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days,
       previous_bar, next_bar
FROM (
    SELECT ticker, lag(data_pregao) OVER (PARTITION BY ticker ORDER BY data_pregao) AS previous_bar,
           data_pregao AS next_bar
    FROM bars
) JOIN (SELECT DISTINCT data_pregao AS day FROM bars) ON day > previous_bar AND day < next_bar
GROUP BY ALL
