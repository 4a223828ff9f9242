-- uses: bars
WITH moves AS (
  SELECT symbol, ts, n, close - lag(close) OVER (PARTITION BY symbol ORDER BY n) AS move,
         CASE WHEN n > 1 THEN greatest(move, 0) END AS gain,
         CASE WHEN n > 1 THEN greatest(-move, 0) END AS loss
  FROM bars
)
SELECT symbol, ts, gain, loss,
       if(n > 5, 100 * avg(gain) OVER w5 / nullif(avg(gain + loss) OVER w5, 0), NULL) AS rsi_5,
       if(n > 9, 100 * avg(gain) OVER w9 / nullif(avg(gain + loss) OVER w9, 0), NULL) AS rsi_9,
       if(n > 14, 100 * avg(gain) OVER w14 / nullif(avg(gain + loss) OVER w14, 0), NULL) AS rsi_14
FROM moves
WINDOW w AS (PARTITION BY symbol ORDER BY n), w5 AS (w ROWS 4 PRECEDING),
       w9 AS (w ROWS 8 PRECEDING), w14 AS (w ROWS 13 PRECEDING)
