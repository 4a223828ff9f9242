-- uses: bars
SELECT DISTINCT s.symbol, s.ts,
       CASE WHEN NOT coalesce(isfinite(prob) AND prob BETWEEN 0 AND 1, false) THEN 'bad_prob'
            WHEN c.ts IS NULL THEN 'no_candle'
            WHEN b.ts IS NULL THEN 'bad_candle' END AS reason
FROM model_scores s
LEFT JOIN candles c ON c.symbol = s.symbol AND c.ts = s.ts
LEFT JOIN bars b ON b.symbol = s.symbol AND b.ts = s.ts
WHERE reason IS NOT NULL
