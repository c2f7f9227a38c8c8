-- Bars, with the number of their day among the market days.
SELECT *, dense_rank() OVER (ORDER BY data_pregao) AS session FROM $bars
