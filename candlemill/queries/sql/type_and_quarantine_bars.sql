WITH cells AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(volume, ' *[+-]?\.\d+ *') THEN '0'
                    ELSE regexp_replace(volume, '(\d)\.\d* *$', '\1') END AS volume),
           try_cast(date[:10] AS DATE) AS day
    FROM text_bars
)
SELECT if(day::VARCHAR = date[:10], day, NULL) AS data_pregao, ticker,
       open AS preco_abertura, close AS preco_fechamento, high AS preco_maximo,
       low AS preco_minimo, volume AS volume_negociado, data_extracao,
       CASE WHEN data_pregao IS NULL THEN 'bad_date' WHEN close IS NULL THEN 'bad_close'
            WHEN ticker IS NULL THEN 'no_ticker' ELSE 'ok' END AS status
FROM $typed_cells
