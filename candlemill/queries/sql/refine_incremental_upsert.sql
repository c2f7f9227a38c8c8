WITH later AS $refine_all,
earlier AS (
    WITH bars AS (
        SELECT * FROM $keyed_rows WHERE data_extracao < '2025-02-10'
        QUALIFY close IS NOT NULL AND row_number() OVER (
            PARTITION BY ticker, data_pregao ORDER BY data_extracao DESC, date DESC) = 1
    )
    SELECT * FROM $refined_figures
)
SELECT *, 'insert' AS action FROM later ANTI JOIN earlier USING (ticker, data_pregao)
UNION ALL
SELECT *, 'delete' FROM earlier ANTI JOIN later USING (ticker, data_pregao)
UNION ALL
SELECT *, 'update'
FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (ticker, data_pregao)
