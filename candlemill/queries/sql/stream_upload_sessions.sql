WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY ticker ORDER BY event_time)
              > INTERVAL 300 SECOND AS after_break
    FROM $file_notices
)
SELECT ticker, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS notices,
       min(data_particao) AS first_partition, max(data_particao) AS last_partition
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY ticker ORDER BY event_time) AS run
    FROM marked
)
GROUP BY ticker, run
