SELECT data_pregao::VARCHAR AS data_particao,
       count(*) FILTER (data_pregao < '2025-02-01') AS bars_before,
       count(*) AS bars_after, sum(volume)::BIGINT AS total_volume
FROM $bars GROUP BY data_pregao
