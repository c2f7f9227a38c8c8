WITH bars AS $bars,
calendar AS (
    SELECT data_pregao, row_number() OVER (ORDER BY data_pregao) AS session
    FROM bars GROUP BY data_pregao
),
due_days AS (
    SELECT ticker, data_pregao
    FROM (
        SELECT ticker, min(data_pregao) AS listed
        FROM symbols LEFT JOIN bars USING (ticker) GROUP BY ticker
    )
    JOIN calendar ON listed IS NULL OR data_pregao >= listed
),
bad_days AS (
    SELECT ticker, data_pregao, true AS missing
    FROM due_days ANTI JOIN bars USING (ticker, data_pregao)
    UNION
    SELECT ticker, data_pregao, false FROM $bar_rule_violations
),
numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY ticker ORDER BY data_pregao) AS request
    FROM (
        SELECT *, data_pregao - lag(data_pregao) OVER by_day > 7
                  AND session - lag(session) OVER by_day > 1 AS apart
        FROM bad_days JOIN calendar USING (data_pregao) SEMI JOIN symbols USING (ticker)
        WINDOW by_day AS (PARTITION BY ticker ORDER BY data_pregao)
    )
)
SELECT ticker, ticker || '.SA' AS symbol, min(data_pregao) AS first_day,
       max(data_pregao) AS last_day, count(*) FILTER (missing) AS missing_bars,
       count(*) FILTER (NOT missing) AS broken_bars
FROM numbered GROUP BY ticker, request
