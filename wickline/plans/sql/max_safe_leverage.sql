-- The fold carries equity over peak, and keeps 0 once the limit is broken.
-- uses: priced_trades
WITH RECURSIVE search AS (
  SELECT run_id, list(g - 4e-4 * (2 + g) ORDER BY n) AS returns, 0e0 AS safe, 1e2 AS step
  FROM priced_trades GROUP BY run_id
  UNION ALL
  SELECT run_id, returns,
         if(list_min(factors) > 0 AND list_reduce(
           factors[2:],
           lambda ratio, factor: if(ratio * factor < 0.8, 0, least(ratio * factor, 1)), 1e0
         ) > 0, safe + step, safe),
         step / 2
  FROM (
    SELECT *, [1 + (safe + step) * r FOR r IN returns] AS factors FROM search WHERE step > 1e-12
  )
)
SELECT run_id, max(len(returns)) AS total_trades, least(max(safe), 100) AS max_leverage
FROM search
GROUP BY run_id
