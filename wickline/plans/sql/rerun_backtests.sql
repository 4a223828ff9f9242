-- uses: validate_run_parameters
WITH expected AS (
  SELECT run_id AS id, symbol, mode, v.take_profit, v.threshold,
         v.capital_fraction * v.leverage AS exposure
  FROM validate_run_parameters v JOIN backtest_runs USING (run_id)
  WHERE valid
)
SELECT id AS run_id, symbol, mode, m.* EXCLUDE (id)
FROM expected JOIN ($setting_metrics) m USING (id)
