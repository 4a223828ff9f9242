-- uses: trade_ledger
WITH sized AS MATERIALIZED (
  SELECT * EXCLUDE (net_return, pnl, equity, peak, drawdown), symbol AS id,
         row_number() OVER (PARTITION BY symbol ORDER BY entry_time) AS n,
         3e0 AS leverage, 1e3 AS initial_capital, 1e0 AS capital_fraction
  FROM trade_ledger
)
SELECT symbol, entry_time, exit_time, entry_price, exit_price, result, gross_return,
       pnl_usd / capital_before AS net_return,
       capital_after / capital_before - 1 AS leveraged_return,
       leverage, margin_used, position_notional, quantity, gross_pnl_usd, entry_fee_usd,
       exit_fee_usd, fees_usd, pnl_usd, capital_before, capital_after, leveraged_return AS pnl,
       capital_after AS equity_capital, capital_after / 1000 AS equity,
       max(equity) OVER (PARTITION BY id ORDER BY n) AS peak,
       equity / nullif(peak, 0) - 1 AS drawdown
FROM ($accounts)
