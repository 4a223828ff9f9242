-- The distinct valid candles, numbered from 1 per symbol.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
FROM (SELECT DISTINCT symbol, ts, open, high, low, close, volume FROM candles)
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
  AND least(open, high, low, close) > 0 AND volume >= 0
