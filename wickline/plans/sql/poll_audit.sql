SELECT symbol, count(*) AS polls, count(*) - count(newest) AS failed_polls,
       count(*) FILTER (polled_at < newest + INTERVAL 1 MINUTE) AS unfinished_polls,
       count(newest) - count(DISTINCT newest) AS repeated_polls,
       coalesce(date_diff('minute', min(newest), max(newest)) + 1 - count(DISTINCT newest), 0)
         AS skipped_minutes
FROM (
  SELECT DISTINCT poll_id, symbol, polled_at, date_trunc('minute', bars[-1].ts) AS newest
  FROM candle_polls
)
GROUP BY symbol
