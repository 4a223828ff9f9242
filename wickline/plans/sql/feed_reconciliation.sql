-- uses: bars, stream_candles
WITH periods AS (
  SELECT symbol, max(first_ts) AS first_ts, min(last_ts) AS last_ts
  FROM (
    SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM bars GROUP BY symbol
    UNION ALL
    SELECT symbol, min(ts), max(ts) FROM stream_candles GROUP BY symbol
  )
  GROUP BY symbol HAVING count(*) = 2
), compared AS (
  SELECT symbol, ts,
         CASE WHEN a.close IS NULL THEN 'feed_only' WHEN f.close IS NULL THEN 'archive_only'
              WHEN (f.open, f.high, f.low, f.close, f.volume)
                <> (a.open, a.high, a.low, a.close, a.volume)
              THEN 'differs' END AS status,
         f.close AS feed_close, f.volume AS feed_volume,
         a.close AS archive_close, a.volume AS archive_volume
  FROM stream_candles f FULL JOIN bars a USING (symbol, ts)
)
SELECT compared.* FROM compared JOIN periods USING (symbol)
WHERE status IS NOT NULL AND ts BETWEEN first_ts AND last_ts
