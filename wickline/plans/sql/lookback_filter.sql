-- uses: bars
SELECT * EXCLUDE (n) FROM bars
WHERE timezone('UTC', ts) >= (SELECT timezone('UTC', max(ts)) - INTERVAL 6 MONTH FROM bars)
