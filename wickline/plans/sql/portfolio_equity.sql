-- uses: bars, trade_ledger
WITH closes AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, arg_max(close, n) AS close FROM bars GROUP BY ALL
), closed AS (
  SELECT symbol, CAST(exit_time AS DATE) AS trade_date, count(*) AS trades,
         product(1 + pnl) AS growth
  FROM trade_ledger GROUP BY ALL
), holdings AS (
  SELECT trade_date, trades, product(coalesce(growth, 1)) OVER so_far AS traded,
         coalesce(last_value(close IGNORE NULLS) OVER so_far / opening, 1) AS held
  FROM (
    SELECT symbol, close AS opening,
           unnest((SELECT list(DISTINCT trade_date) FROM closes)) AS trade_date
    FROM bars WHERE n = 1
  )
  LEFT JOIN closes USING (symbol, trade_date) LEFT JOIN closed USING (symbol, trade_date)
  WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT trade_date, CAST(coalesce(sum(trades), 0) AS BIGINT) AS closed_trades, avg(traded) AS equity,
       equity / nullif(max(equity) OVER (ORDER BY trade_date), 0) - 1 AS drawdown,
       avg(held) AS hold_equity
FROM holdings
GROUP BY trade_date
