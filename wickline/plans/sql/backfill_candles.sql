-- uses: bars, ingest_candle_pages
SELECT * EXCLUDE (n), 'kept' AS action FROM bars
UNION ALL
SELECT p.* EXCLUDE (page_id), CASE WHEN c.ts IS NULL THEN 'inserted' ELSE 'repaired' END
FROM (SELECT * FROM ingest_candle_pages ANTI JOIN bars USING (symbol, ts)) p
LEFT JOIN (SELECT DISTINCT symbol, ts FROM candles) c ON c.symbol = p.symbol AND c.ts = p.ts
UNION ALL
SELECT DISTINCT *, 'unrepaired'
FROM candles ANTI JOIN bars USING (symbol, ts) ANTI JOIN ingest_candle_pages USING (symbol, ts)
