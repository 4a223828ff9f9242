-- The six metrics of the table `ledger` for every `id` in the table `expected`.
SELECT id, count(pnl) AS total_trades,
       coalesce(avg((pnl > 0)::INT), 0) AS win_rate,
       CASE WHEN count(pnl) = 0 THEN 0
            WHEN min(pnl) >= 0 THEN 'infinity'::DOUBLE
            ELSE sum(greatest(pnl, 0)) / -sum(least(pnl, 0)) END AS profit_factor,
       coalesce(avg(pnl), 0) AS expectancy,
       coalesce(arg_max(equity, n), 1) AS final_equity,
       CASE WHEN count(pnl) = 0 THEN 0 ELSE min(drawdown) END AS max_drawdown
FROM (SELECT DISTINCT id FROM expected) LEFT JOIN ($curves) USING (id)
GROUP BY id
