-- Each bar with each of its next five.
-- uses: bars
SELECT b.symbol, b.ts AS entry_time, step::INT AS step, b.close AS entry_price,
       later.ts, later.high, later.low, later.close
FROM (SELECT *, unnest(range(1, 6)) AS step FROM bars) b
JOIN bars later ON later.symbol = b.symbol AND later.n = b.n + step
