-- How each bar's trade ends under each take-profit in the table `targets`.
-- uses: next_bars
SELECT symbol, take_profit, entry_time, ts AS exit_time, entry_price,
       CASE WHEN won THEN upper WHEN lost THEN lower ELSE close END AS exit_price,
       CASE WHEN won THEN 'tp' WHEN lost THEN 'sl' ELSE 'timeout' END AS result,
       step AS bars_held, won AND lost AS both_touched,
       (exit_price - entry_price) / entry_price AS g
FROM (
  SELECT *, entry_price * (1 + take_profit) AS upper, entry_price * (1 - 8e-4) AS lower,
         high >= upper AS won, low <= lower AS lost
  FROM (SELECT *, unnest((SELECT list(take_profit) FROM targets)) AS take_profit FROM next_bars)
)
QUALIFY row_number() OVER (
  PARTITION BY symbol, entry_time, take_profit
  ORDER BY CASE WHEN won OR lost THEN step END NULLS LAST, step DESC
) = 1
