-- uses: priced_trades
WITH RECURSIVE search AS (
  SELECT run_id, list(g) AS returns, 0e0 AS fee, 1e-2 AS step FROM priced_trades GROUP BY run_id
  UNION ALL
  SELECT run_id, returns,
         if(list_product([greatest(1 + g - 2 * (fee + step), 0) FOR g IN returns]) >= 1,
           fee + step, fee),
         step / 2
  FROM search WHERE step > 1e-14
)
SELECT run_id, max(len(returns)) AS total_trades, least(max(fee), 1e-2) AS breakeven_fee
FROM search
GROUP BY run_id
