SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY data_pregao DESC)::INT AS position,
       * EXCLUDE (ticker)
FROM $display_rows QUALIFY position <= 30
