-- uses: accepted_bars, scores
WITH bars AS (FROM accepted_bars), steps AS (
  SELECT b.symbol, b.ts AS entry_time, later.ts AS exit_time, b.close AS entry_price, later.close,
         b.close * (1 + 20e-4) AS upper, b.close * (1 - 8e-4) AS lower, later.n - b.n AS step,
         later.high >= upper AS won, later.low <= lower AS lost
  FROM bars b
  JOIN scores s ON s.symbol = b.symbol AND s.ts = b.ts AND s.prob > 65e-2
  JOIN bars later ON later.symbol = b.symbol AND later.n BETWEEN b.n + 1 AND b.n + 5
), closed AS (
  SELECT symbol, entry_time, exit_time, entry_price,
         CASE WHEN won THEN upper WHEN lost THEN lower ELSE close END AS exit_price,
         CASE WHEN won THEN 'tp' WHEN lost THEN 'sl' ELSE 'timeout' END AS result,
         (exit_price - entry_price) / entry_price - 8e-4 AS pnl
  FROM steps
  WHERE won OR lost OR step = 5
  QUALIFY row_number() OVER (PARTITION BY symbol, entry_time ORDER BY step) = 1
)
SELECT *, product(1 + pnl) OVER (PARTITION BY symbol ORDER BY exit_time, entry_time) AS equity
FROM closed
