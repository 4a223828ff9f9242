-- uses: bars
SELECT symbol, ts, log_ret_1, ln(close / lag(close, 3) OVER w) AS log_ret_3,
       ln(close / lag(close, 5) OVER w) AS log_ret_5,
       CASE WHEN n > 5 THEN stddev_samp(log_ret_1) OVER (w ROWS 4 PRECEDING) END AS ret_std_5,
       CASE WHEN n > 15 THEN stddev_samp(log_ret_1) OVER (w ROWS 14 PRECEDING) END AS ret_std_15
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY n)) AS log_ret_1 FROM bars)
WINDOW w AS (PARTITION BY symbol ORDER BY n)
