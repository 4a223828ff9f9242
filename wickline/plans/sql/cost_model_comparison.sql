-- uses: priced_trades
WITH ledger AS (
  SELECT {run_id: run_id, cost_model: unnest(['flat', 'notional', 'slippage'])} AS id, n,
         unnest([
           g - 8e-4,
           greatest(g - 4e-4 * (2 + g), -1),
           ((exit_price - 1) - (entry_price + 1)) / (entry_price + 1) - 1e-3
         ]) AS pnl
  FROM priced_trades
), expected AS (FROM ledger)
SELECT unnest(id), * EXCLUDE (id) FROM ($metrics)
