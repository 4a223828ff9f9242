-- uses: priced_trades
WITH ledger AS (
  SELECT run_id AS id, n, trade_id, run_id, entry_time, exit_time, entry_price, exit_price, result,
         1e0 AS entry_slippage, 1e0 AS exit_slippage,
         entry_price + 1 AS entry_price_real, exit_price - 1 AS exit_price_real,
         (exit_price_real - entry_price_real) / entry_price_real AS gross_return_real,
         gross_return_real - 1e-3 AS net_return_real, net_return_real AS pnl
  FROM priced_trades
)
SELECT * EXCLUDE (id, n) FROM ($curves)
