-- One row per ticker, day and download.
SELECT * FROM $keyed_rows
QUALIFY row_number() OVER (PARTITION BY ticker, data_pregao, data_extracao ORDER BY date DESC) = 1
