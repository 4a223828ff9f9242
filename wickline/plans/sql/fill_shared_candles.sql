-- uses: bars, ingest_candle_pages, stream_candles
SELECT symbol, ts, open, high, low, close, volume, source
FROM (
  SELECT *, 'archive' AS source, 1 AS trust FROM bars
  UNION ALL BY NAME
  SELECT *, 'download' AS source, 2 AS trust FROM ingest_candle_pages
  UNION ALL BY NAME
  SELECT *, 'feed' AS source, 3 AS trust FROM stream_candles
)
QUALIFY trust = min(trust) OVER (PARTITION BY symbol, ts)
