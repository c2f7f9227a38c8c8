-- Each bar with the closes of its ticker's last twenty bars, once there are that many.
SELECT ticker, data_pregao, close,
       if(count(*) OVER recent = 20, list(close) OVER recent, NULL) AS closes
FROM $bars
WINDOW recent AS (PARTITION BY ticker ORDER BY data_pregao ROWS 19 PRECEDING)
