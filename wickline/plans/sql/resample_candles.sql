-- uses: bars
SELECT symbol, timeframe, start AS ts, arg_min(open, n) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, n) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM (
  SELECT * EXCLUDE (ts), unnest(['5m', '1h', '1d']) AS timeframe,
         timezone('UTC', time_bucket(to_minutes(unnest([5, 60, 1440])), timezone('UTC', ts)))
           AS start
  FROM bars
)
GROUP BY symbol, timeframe, start
