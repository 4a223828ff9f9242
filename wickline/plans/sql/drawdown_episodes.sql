-- uses: equity_curve
WITH marked AS (
  SELECT *, row_number() OVER w AS n, lead(entry_time) OVER w AS next_time
  FROM equity_curve
  WINDOW w AS (PARTITION BY run_id ORDER BY entry_time, trade_id)
), under AS (
  SELECT *, n - row_number() OVER (PARTITION BY run_id ORDER BY n) AS island
  FROM marked WHERE peak > 0 AND drawdown < -1e-9
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY island) AS episode_no,
       min(entry_time) AS start_time, max(entry_time) AS end_time,
       last(next_time ORDER BY n) AS recovery_time, count(*) AS trade_count, min(drawdown) AS depth
FROM under
GROUP BY run_id, island
