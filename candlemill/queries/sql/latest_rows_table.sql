SELECT row_number() OVER (ORDER BY data_pregao DESC, ticker)::INT AS position, *
FROM $display_rows QUALIFY position <= 30
