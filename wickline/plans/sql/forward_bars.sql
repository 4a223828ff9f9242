-- uses: next_bars, scores
SELECT * FROM next_bars b
SEMI JOIN scores s ON s.symbol = b.symbol AND s.ts = b.entry_time AND s.prob > 0.65
