-- uses: priced_trades
WITH ledger AS (
  SELECT *, (run_id, leverage, capital_fraction) AS id,
         greatest(capital_fraction * leverage * (g - 4e-4 * (2 + g)), -1) AS pnl
  FROM (
    SELECT *, unnest([0.25, 0.5, 1])::DOUBLE AS capital_fraction
    FROM (SELECT *, unnest([1, 2, 3, 5, 10])::DOUBLE AS leverage FROM priced_trades)
  )
  QUALIFY coalesce(n <= min(n) FILTER (pnl = -1) OVER (PARTITION BY id), true)
)
SELECT run_id, leverage, capital_fraction, count(*) AS total_trades,
       1000 * arg_max(equity, n) AS final_capital, min(drawdown) AS max_drawdown,
       min(pnl) = -1 AS ruined
FROM ($curves)
GROUP BY run_id, leverage, capital_fraction
