SELECT DISTINCT ticker, date, data_extracao, data_pregao, open AS preco_abertura,
       close AS preco_fechamento, high AS preco_maximo, low AS preco_minimo,
       volume AS volume_negociado
FROM $keyed_rows WHERE close IS NOT NULL
