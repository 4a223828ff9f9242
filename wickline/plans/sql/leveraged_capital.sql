-- uses: priced_trades, validate_run_parameters
WITH sized AS MATERIALIZED (
  SELECT run_id AS id, * FROM priced_trades
  JOIN validate_run_parameters USING (run_id)
  SEMI JOIN (FROM backtest_runs WHERE mode = 'With Leverage') USING (run_id)
  WHERE valid OR problem IN ('take_profit', 'threshold')
)
SELECT trade_id, run_id, capital_before, margin_used, position_notional, quantity, fees_usd,
       pnl_usd,
       capital_after, capital_after = 0 AS ruined
FROM ($accounts)
