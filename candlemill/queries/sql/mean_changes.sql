-- Each ticker's mean daily change, rounded in whole numbers of ten-thousandths.
SELECT ticker, sign(units) * ((2 * abs(units) + changes) // (2 * changes)) / 1e4 AS mean_change
FROM (
    SELECT ticker, sum(round(variacao_diaria_pct * 1e4)::HUGEINT) AS units,
           count(variacao_diaria_pct) AS changes
    FROM $refine_all GROUP BY ticker
)
