WITH bars AS $session_bars
SELECT b.data_pregao, count(p.close) AS members,
       coalesce(avg(b.close / p.close) - 1, 0) AS mean_return,
       100 * product(1 + mean_return) OVER (ORDER BY b.data_pregao) AS index_level
FROM bars b LEFT JOIN bars p
  ON p.ticker = b.ticker AND p.session = b.session - 1 AND b.close > 0 AND p.close > 0
 AND b.close <= 3 * p.close AND p.close <= 3 * b.close
GROUP BY b.data_pregao
