-- uses: bars, ingest_candle_pages
SELECT * EXCLUDE (n), 'held' AS origin FROM bars
UNION ALL
SELECT * EXCLUDE (page_id, mark), 'new'
FROM ingest_candle_pages
LEFT JOIN (SELECT symbol, max(ts) AS mark FROM bars GROUP BY symbol) USING (symbol)
WHERE mark IS NULL OR ts >= mark + INTERVAL 1 MINUTE
