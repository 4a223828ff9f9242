-- uses: bars, missing_candles
WITH gaps AS (
  SELECT symbol, epoch_ms(gap_start) // 60000 AS low, epoch_ms(gap_end) // 60000 AS high
  FROM missing_candles
), pieces AS (
  SELECT symbol, page, greatest(low, page * 1500) AS since, least(high, page * 1500 + 1499) AS until
  FROM (
    SELECT *, unnest(generate_series(floor(low / 1500)::BIGINT, floor(high / 1500)::BIGINT)) AS page
    FROM gaps
  )
)
SELECT symbol, 'backfill' AS purpose, min(since) * 60000 AS since_ms,
       (max(until) - min(since) + 1)::INT AS bar_limit
FROM pieces GROUP BY symbol, page
UNION ALL
SELECT symbol, 'top_up', epoch_ms(date_trunc('minute', max(ts))) + 60000, 1500
FROM bars GROUP BY symbol
