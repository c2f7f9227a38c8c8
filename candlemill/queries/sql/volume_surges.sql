SELECT ticker, data_pregao, volume_negociado AS volume, sum(volume) OVER past / 20 AS baseline,
       volume / baseline AS ratio, variacao_diaria_pct AS change_pct
FROM $refine_all WHERE volume >= 0
WINDOW past AS (PARTITION BY ticker ORDER BY data_pregao ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 20 AND baseline > 0
    AND 20 * volume::HUGEINT >= 3 * sum(volume) OVER past
