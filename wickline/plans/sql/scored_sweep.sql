-- uses: bars
WITH expected AS MATERIALIZED (
  SELECT *, {symbol: symbol, take_profit: take_profit, threshold: threshold, mode: mode,
             leverage: exposure} AS id
  FROM (
    SELECT *, unnest(['No Leverage', 'With Leverage']) AS mode, unnest([1e0, 3e0]) AS exposure
    FROM (
      SELECT *, unnest([65e-2, 70e-2, 75e-2]) AS threshold
      FROM (SELECT symbol, unnest(range(16, 26)) / 1e4 AS take_profit FROM bars WHERE n = 1)
    )
  )
)
SELECT unnest(id), * EXCLUDE (id) FROM ($setting_metrics)
