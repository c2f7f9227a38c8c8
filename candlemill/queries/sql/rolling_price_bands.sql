SELECT ticker, data_pregao, close, list_avg(closes) AS middle, list_stddev_pop(closes) AS deviation,
       middle - 2 * deviation AS lower_band, middle + 2 * deviation AS upper_band
FROM $twenty_closes
