-- uses: training_set
SELECT s.symbol, s.split, count(ts) AS row_count, count(ts) FILTER (label = 1) AS positives,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT symbol, unnest(['train', 'val', 'test', 'all']) AS split FROM training_set) s
LEFT JOIN training_set t ON t.symbol = s.symbol AND s.split IN (t.split, 'all')
GROUP BY s.symbol, s.split
