SELECT ticker, count(*) AS observations,
       if(min(market) < max(market), covar_pop(move, market) / var_pop(market), NULL) AS beta,
       avg(move) - beta * avg(market) AS alpha,
       if(beta IS NOT NULL AND min(move) < max(move), corr(move, market) ** 2, NULL) AS r_squared
FROM (SELECT *, avg(move) OVER (PARTITION BY data_pregao) AS market FROM $moves)
GROUP BY ticker HAVING observations >= 20
