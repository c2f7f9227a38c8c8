SELECT ticker, grain, date_trunc(grain, data_pregao)::DATE AS period_start,
       arg_min(open, data_pregao) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, data_pregao) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM $bars)
GROUP BY ALL
