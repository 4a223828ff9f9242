SELECT (row_number() OVER (ORDER BY ts, symbol) - 1)::INT AS row_no, *
FROM (SELECT DISTINCT * FROM candles)
QUALIFY row_no < 5
