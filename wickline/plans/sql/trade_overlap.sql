WITH trades AS (
  SELECT DISTINCT run_id, trade_id, entry_time, exit_time
  FROM trade_log WHERE exit_time > entry_time
), met AS (
  SELECT a.*, count(*) > 1 AS is_shared,
         count(*) FILTER (b.entry_time <= a.entry_time) AS open_at_entry,
         max(b.exit_time) FILTER ((b.entry_time, b.trade_id) < (a.entry_time, a.trade_id))
           AS covered
  FROM trades a
  JOIN trades b ON a.run_id = b.run_id AND b.entry_time < a.exit_time AND a.entry_time < b.exit_time
  GROUP BY ALL
)
SELECT run_id, count(*) AS total_trades, max(open_at_entry) AS max_open,
       first(entry_time ORDER BY open_at_entry DESC, entry_time) AS max_open_at,
       count(*) FILTER (is_shared) AS overlapping_trades,
       sum(greatest(epoch_us(exit_time) - epoch_us(greatest(entry_time, covered)), 0)) / 6e7
         AS exposed_minutes
FROM met
GROUP BY run_id
