WITH initial AS (SELECT *, data_pregao::VARCHAR AS data_particao FROM $last_versions),
landed AS $land_downloads
SELECT data_particao, ticker, open, high, low, close, volume, data_extracao, action
FROM (
    SELECT *, 'kept' AS action FROM initial ANTI JOIN landed USING (data_particao, ticker)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS action FROM landed SEMI JOIN initial USING (data_particao, ticker)
    UNION ALL BY NAME
    SELECT *, 'added' AS action FROM landed ANTI JOIN initial USING (data_particao, ticker)
)
