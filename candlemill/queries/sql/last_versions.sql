-- The last version of each ticker and day.
SELECT * FROM $keyed_rows
QUALIFY row_number() OVER (
    PARTITION BY ticker, data_pregao ORDER BY data_extracao DESC, date DESC) = 1
