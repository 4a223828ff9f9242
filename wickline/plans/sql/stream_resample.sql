-- uses: stream_candles
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, c.ts) AS ts, arg_min(open, c.ts) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, c.ts) AS close, sum(volume) AS volume,
       count(*) AS bar_count
FROM stream_candles c
GROUP BY 1, 2
