-- uses: bars
WITH raw AS (
  SELECT symbol, count(*) AS raw_rows,
         count(DISTINCT (ts, open, high, low, close, volume)) AS distinct_rows
  FROM candles GROUP BY symbol
)
SELECT symbol, raw_rows, raw_rows - distinct_rows AS repeated_rows,
       distinct_rows - count(ts) AS invalid_rows, count(ts) AS total_candles,
       min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(date_diff('minute', min(ts), max(ts)) + 1
         - count(DISTINCT date_trunc('minute', ts)), 0)
         AS missing_minutes
FROM raw LEFT JOIN bars USING (symbol)
GROUP BY symbol, raw_rows, distinct_rows
