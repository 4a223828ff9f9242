-- Equity, peak and drawdown over the table `ledger`, whose trades are keyed by `id` in order `n`.
SELECT *, max(equity) OVER (PARTITION BY id ORDER BY n) AS peak,
       equity / nullif(peak, 0) - 1 AS drawdown
FROM (SELECT *, product(1 + pnl) OVER (PARTITION BY id ORDER BY n) AS equity FROM ledger)
