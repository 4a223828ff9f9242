-- The barriers of each bar in the table `series`, its label, and the bar that decides the label.
SELECT symbol, ts, tp_price, sl_price,
       CASE WHEN touch IS NULL THEN -1 WHEN touch.high >= tp_price THEN 1 ELSE 0 END AS label,
       coalesce(touch.ts, later[5].ts) AS decided_ts
FROM (
  SELECT *, [b FOR b IN later IF b.high >= tp_price OR b.low <= sl_price][1] AS touch
  FROM (
    SELECT symbol, ts, close * (1 + 23e-4) AS tp_price, close * (1 - 8e-4) AS sl_price,
           list({ts: ts, high: high, low: low}) OVER (
             PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING
           ) AS later
    FROM series
  )
)
