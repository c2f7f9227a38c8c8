WITH marked AS (
    SELECT *, (open, high, low, close, volume) IS DISTINCT FROM
              lag((open, high, low, close, volume))
                  OVER (PARTITION BY ticker, data_pregao ORDER BY data_extracao) AS changed
    FROM $all_versions
),
numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY ticker, data_pregao ORDER BY data_extracao)::INT
                  AS revision
    FROM marked
),
revisions AS (
    SELECT ticker, data_pregao, revision, open, high, low, close, volume,
           min(data_extracao) AS valid_from, count(*) AS downloads
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (downloads),
       lead(valid_from) OVER (PARTITION BY ticker, data_pregao ORDER BY revision) AS valid_to,
       downloads
FROM revisions
