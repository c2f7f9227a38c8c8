WITH refined AS $refine_all,
entries AS (
    SELECT *, 'gainers' AS board, variacao_diaria_pct AS merit FROM refined
    UNION ALL SELECT *, 'losers', -variacao_diaria_pct FROM refined
    UNION ALL SELECT *, 'most_traded', volume_negociado FROM refined
)
SELECT data_pregao, board,
       row_number() OVER (PARTITION BY data_pregao, board ORDER BY merit DESC, ticker)::INT
           AS position,
       ticker, company, variacao_diaria_pct AS change_pct, volume_negociado AS volume
FROM entries LEFT JOIN symbols USING (ticker)
WHERE merit > 0 QUALIFY position <= 10
