WITH filled AS (
  SELECT run_id, coalesce(take_profit, 23e-4) AS take_profit,
         coalesce(threshold, 65e-2) AS threshold,
         coalesce(leverage, 3) AS leverage, coalesce(initial_capital, 1000) AS initial_capital,
         coalesce(capital_fraction, 1) AS capital_fraction
  FROM backtest_runs
)
SELECT * EXCLUDE (problem), problem IS NULL AS valid, problem
FROM (
  SELECT *, CASE WHEN NOT isfinite(leverage) OR leverage <= 0 THEN 'leverage'
                 WHEN NOT isfinite(initial_capital) OR initial_capital <= 0 THEN 'initial_capital'
                 WHEN isnan(capital_fraction) OR capital_fraction <= 0 OR capital_fraction > 1
                 THEN 'capital_fraction'
                 WHEN NOT isfinite(take_profit) THEN 'take_profit'
                 WHEN NOT isfinite(threshold) THEN 'threshold' END AS problem
  FROM filled
)
