-- uses: booked_trades
WITH RECURSIVE successors AS MATERIALIZED (
  SELECT a.run_id, a.n, min(b.n) AS next_n
  FROM booked_trades a
  JOIN booked_trades b ON a.run_id = b.run_id AND b.n > a.n AND b.entry_time >= a.exit_time
  GROUP BY a.run_id, a.n
), taken AS (
  SELECT run_id, n, 1::BIGINT AS trade_no FROM booked_trades WHERE n = 1
  UNION ALL
  SELECT run_id, next_n, trade_no + 1 FROM taken JOIN successors USING (run_id, n)
)
SELECT trade_id, run_id, trade_no, entry_time, exit_time, pnl,
       product(1 + pnl) OVER (PARTITION BY run_id ORDER BY n) AS equity
FROM taken JOIN booked_trades USING (run_id, n)
