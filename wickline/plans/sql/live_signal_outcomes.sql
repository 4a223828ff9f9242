-- uses: bars, stream_alerts, first_touch_labels
WITH matched AS (
  SELECT a.*, if(b.ts > logged_at - INTERVAL 5 MINUTE, b.ts, NULL) AS ts
  FROM stream_alerts a ASOF LEFT JOIN bars b ON a.symbol = b.symbol AND a.logged_at >= b.ts
)
SELECT symbol, logged_at, price, probability, ts AS bar_ts, close, label,
       if(isfinite(price) AND price > 0, close / price - 1, NULL) AS price_drift
FROM matched LEFT JOIN bars USING (symbol, ts) LEFT JOIN first_touch_labels USING (symbol, ts)
