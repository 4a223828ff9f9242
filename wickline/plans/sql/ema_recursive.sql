-- uses: bars
WITH series AS MATERIALIZED (SELECT symbol AS id, * FROM bars)
SELECT symbol, ts, ema_9, ema_21, ema9_dist, ema21_dist
FROM series JOIN ($recursive_averages) USING (id, n)
