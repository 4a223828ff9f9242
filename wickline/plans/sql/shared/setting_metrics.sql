-- The metrics of trading the stored scores under each row of options in the table `expected`.
-- uses: scores, volatility_regime
WITH targets AS (SELECT DISTINCT take_profit FROM expected),
trades AS (
  SELECT e.id, x.entry_time AS n, e.mode <> 'No Leverage' AS leveraged,
         CASE WHEN leveraged THEN greatest(e.exposure * (g - 4e-4 * (2 + g)), -1)
              ELSE g - 8e-4 END AS pnl
  FROM expected e
  JOIN scores s ON s.symbol = e.symbol AND s.prob > e.threshold
  JOIN volatility_regime v ON v.symbol = s.symbol AND v.ts = s.ts AND v.high_volatility
  JOIN ($exits) x ON x.symbol = s.symbol AND x.entry_time = s.ts AND x.take_profit = e.take_profit
), ledger AS (
  SELECT * FROM trades
  QUALIFY coalesce(n <= min(n) FILTER (leveraged AND pnl = -1) OVER (PARTITION BY id), true)
)
$metrics
