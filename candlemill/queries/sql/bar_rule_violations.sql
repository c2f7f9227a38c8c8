SELECT ticker, data_pregao, rule, data_extracao
FROM (
    SELECT *, unnest([
        if(open IS NULL OR high IS NULL OR low IS NULL OR volume IS NULL, 'missing_value', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'non_positive_price', NULL),
        if(high < low, 'high_below_low', NULL),
        if(open > high OR open < low, 'open_outside_range', NULL),
        if(close > high OR close < low, 'close_outside_range', NULL),
        if(volume < 0, 'negative_volume', NULL)]) AS rule
    FROM $bars
)
WHERE rule IS NOT NULL
