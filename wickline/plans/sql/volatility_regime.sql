-- uses: bars
WITH ranges AS (
  SELECT symbol, ts, n, lag(close) OVER (PARTITION BY symbol ORDER BY n) AS last_close,
         greatest(high - low, abs(high - last_close), abs(low - last_close)) AS true_range
  FROM bars
), means AS (
  SELECT *, if(n >= 7, avg(true_range) OVER (w ROWS 6 PRECEDING), NULL) AS atr_7,
         if(n >= 14, avg(true_range) OVER (w ROWS 13 PRECEDING), NULL) AS atr_14
  FROM ranges
  WINDOW w AS (PARTITION BY symbol ORDER BY n)
)
SELECT symbol, ts, true_range, atr_7, atr_14,
       if(n >= 113, median(atr_14) OVER (PARTITION BY symbol ORDER BY n ROWS 99 PRECEDING), NULL)
         AS atr_med,
       coalesce(atr_14 - 1.2 * atr_med > 1e-9 * atr_14, false) AS high_volatility
FROM means
