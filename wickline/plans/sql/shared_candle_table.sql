-- uses: fill_shared_candles
WITH series AS MATERIALIZED (
  SELECT symbol AS id, *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
  FROM fill_shared_candles
)
SELECT c.*, label, ema21_dist
FROM fill_shared_candles c
JOIN ($touches) USING (symbol, ts)
LEFT JOIN ($training_features) USING (symbol, ts)
