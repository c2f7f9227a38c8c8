-- Moves from open to close in percent.
SELECT ticker, data_pregao, (close / open - 1) * 100 AS move FROM $bars WHERE open > 0 AND close > 0
