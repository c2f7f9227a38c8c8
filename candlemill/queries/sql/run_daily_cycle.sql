WITH bars AS (
    SELECT * EXCLUDE (data_particao),
           data_particao::DATE AS data_pregao, data_particao[:7] AS ano_mes
    FROM $land_scheduled_upsert WHERE close IS NOT NULL
)
SELECT ticker, ano_mes, media_fechamento_mes, maximo_mes, minimo_mes, volume_total_mes,
       qtd_pregoes_mes, arg_max(media_movel_5d, data_pregao) AS last_moving_average
FROM $refined_figures GROUP BY ALL
