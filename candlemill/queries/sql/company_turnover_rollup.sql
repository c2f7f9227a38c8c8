SELECT ['company_month', 'company', 'month', 'total'][grouping(company, ano_mes) + 1] AS grain,
       company, ano_mes, count(DISTINCT ticker) AS tickers, count(*) AS bars,
       sum(volume)::BIGINT AS total_volume, sum(close * volume) AS turnover
FROM $bars LEFT JOIN symbols USING (ticker)
GROUP BY CUBE (company, ano_mes) HAVING count(*) > 0
