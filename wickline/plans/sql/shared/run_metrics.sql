-- Every recorded run with its six metrics and the distinct leverages of its trades.
-- uses: booked_trades
WITH ledger AS (SELECT run_id AS id, * FROM booked_trades),
expected AS (SELECT run_id AS id, * FROM backtest_runs),
traded AS (
  SELECT id, list_sort(list(DISTINCT leverage)) AS leverages FROM ledger
  WHERE isfinite(leverage) GROUP BY id
)
SELECT *, if(mode = 'No Leverage', 1e0, 3e0) AS mode_leverage
FROM expected JOIN ($metrics) USING (id) LEFT JOIN traded USING (id)
