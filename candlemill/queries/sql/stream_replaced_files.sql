WITH starting AS (
    SELECT ticker, data_pregao, close AS old_close
    FROM $keyed_rows WHERE data_extracao < '2025-02-01'
    QUALIFY close IS NOT NULL AND row_number() OVER (
        PARTITION BY ticker, data_pregao ORDER BY data_extracao DESC, date DESC) = 1
),
compared AS (
    SELECT ticker, data_pregao, old_close, close AS preco_fechamento, volume AS volume_negociado,
           CASE WHEN old_close IS NULL THEN 'added' WHEN close IS NULL THEN 'withdrawn'
                ELSE 'refreshed' END AS action
    FROM starting FULL JOIN $bars USING (ticker, data_pregao)
)
SELECT * FROM compared SEMI JOIN $file_notices notices
    ON notices.ticker = compared.ticker AND notices.data_particao = data_pregao::VARCHAR
