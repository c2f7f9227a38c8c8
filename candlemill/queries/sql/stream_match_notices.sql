WITH timed AS (
    SELECT *, try_cast(data_extracao AS TIMESTAMP) AS landed FROM $landings
    WHERE strftime(landed, '%Y-%m-%d %H:%M:%S') = data_extracao
)
SELECT l.ticker, l.data_particao, l.data_extracao, n.event_id,
       (epoch_us(n.event_time) - epoch_us(l.landed)) / 1e6 AS lag_seconds
FROM timed l LEFT JOIN $file_notices n
  ON n.ticker = l.ticker AND n.data_particao = l.data_particao
 AND n.event_time BETWEEN l.landed AND l.landed + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY l.ticker, l.data_particao, l.data_extracao ORDER BY n.event_time, n.event_id) = 1
