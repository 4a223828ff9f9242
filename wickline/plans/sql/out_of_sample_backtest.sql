-- uses: entry_signals, volatility_regime
WITH targets AS (SELECT unnest(range(16, 26)) / 1e4 AS take_profit),
signals AS MATERIALIZED (
  SELECT symbol, ts, prob,
         (5 * (row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1)
            // count(*) OVER (PARTITION BY symbol))::INT AS fold
  FROM entry_signals
), folds AS (
  SELECT symbol, fold, min(ts) AS fold_start FROM signals GROUP BY ALL
), trades AS MATERIALIZED (
  SELECT s.symbol, fold, take_profit, threshold, entry_time, exit_time, g - 8e-4 AS pnl
  FROM (SELECT *, unnest([65e-2, 70e-2, 75e-2]) AS threshold FROM signals) s
  JOIN volatility_regime USING (symbol, ts)
  JOIN ($exits) x ON x.symbol = s.symbol AND x.entry_time = s.ts
  WHERE high_volatility AND prob > threshold
), past AS (
  SELECT f.*, take_profit, threshold, product(1 + pnl) AS past_equity
  FROM folds f JOIN trades t ON t.symbol = f.symbol AND t.exit_time < f.fold_start
  GROUP BY ALL
), best AS (
  SELECT * FROM past
  QUALIFY abs(past_equity / max(past_equity) OVER (PARTITION BY symbol, fold) - 1) <= 1e-9
), expected AS MATERIALIZED (
  SELECT *, {symbol: symbol, fold: fold} AS id FROM best
  QUALIFY row_number() OVER (PARTITION BY symbol, fold ORDER BY take_profit, threshold) = 1
), ledger AS (
  SELECT id, entry_time AS n, pnl
  FROM expected JOIN trades USING (symbol, fold, take_profit, threshold)
)
SELECT * EXCLUDE (id),
       product(final_equity) OVER (PARTITION BY symbol ORDER BY fold) AS chained_equity
FROM expected JOIN ($metrics) USING (id)
