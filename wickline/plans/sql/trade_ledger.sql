-- uses: entry_signals, first_touch_exits
WITH ledger AS (
  SELECT x.*, x.symbol AS id, entry_time AS n, net_return AS pnl
  FROM first_touch_exits x
  SEMI JOIN entry_signals s ON s.symbol = x.symbol AND s.ts = x.entry_time AND s.enter
)
SELECT symbol, entry_time, exit_time, entry_price, exit_price, result,
       (exit_price - entry_price) / entry_price AS gross_return, net_return, pnl,
       equity, peak, drawdown
FROM ($curves)
