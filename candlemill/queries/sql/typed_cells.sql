-- A relation named cells, with its four prices and its volume read from text.
SELECT * EXCLUDE (open, high, low, close, volume),
       CASE WHEN regexp_full_match(
                     COLUMNS('^(open|high|low|close)$'),
                     ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(COLUMNS('^(open|high|low|close)$') AS DOUBLE))
            THEN try_cast(COLUMNS('^(open|high|low|close)$') AS DOUBLE) END AS "\1",
       if(regexp_full_match(volume, ' *[+-]?\d+ *'), try_cast(volume AS BIGINT), NULL) AS volume
FROM cells
