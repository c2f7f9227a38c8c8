SELECT ticker, sum(volume)::BIGINT AS total_volume, total_volume / 1e6 AS volume_millions,
       total_volume / nullif(sum(total_volume) OVER (), 0) AS share
FROM $bars GROUP BY ticker
