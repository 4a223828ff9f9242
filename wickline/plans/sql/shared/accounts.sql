-- The account of each `id` in the table `sized`, carried trade by trade until its capital is gone.
WITH RECURSIVE walk AS (
  SELECT id, n, initial_capital AS capital_before FROM sized WHERE n = 1
  UNION ALL
  SELECT id, n + 1, capital_before + capital_before * capital_fraction * leverage / entry_price
         * (exit_price - entry_price - 4e-4 * (entry_price + exit_price)) AS carried
  FROM walk JOIN sized USING (id, n)
  WHERE carried > 0
)
SELECT *, capital_before * capital_fraction AS margin_used,
       margin_used * leverage AS position_notional,
       position_notional / entry_price AS quantity,
       (exit_price - entry_price) * quantity AS gross_pnl_usd,
       4e-4 * position_notional AS entry_fee_usd, 4e-4 * quantity * exit_price AS exit_fee_usd,
       entry_fee_usd + exit_fee_usd AS fees_usd, gross_pnl_usd - fees_usd AS pnl_usd,
       greatest(capital_before + pnl_usd, 0) AS capital_after
FROM walk JOIN sized USING (id, n)
