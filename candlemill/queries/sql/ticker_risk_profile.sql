SELECT ticker, len(moves) AS observations, list_stddev_samp(moves) AS volatility,
       volatility * sqrt(252) AS annual_volatility, moves[(observations + 1) // 2] AS median_move,
       moves[(observations + 19) // 20] AS tail_move,
       list_avg(moves[:(observations + 19) // 20]) AS expected_shortfall
FROM (SELECT ticker, list(move ORDER BY move) AS moves FROM $moves GROUP BY ticker)
WHERE observations >= 20
