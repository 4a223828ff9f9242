-- The recursive averages of the table `series`, bar by bar from its first close.
WITH RECURSIVE walk AS (
  SELECT id, n, close, close AS ema_9, close AS ema_21 FROM series WHERE n = 1
  UNION ALL
  SELECT s.id, s.n, s.close, ema_9 + (s.close - ema_9) * 2 / 10,
         ema_21 + (s.close - ema_21) * 2 / 22
  FROM walk JOIN series s ON s.id = walk.id AND s.n = walk.n + 1
)
SELECT id, n, ema_9, ema_21, close - ema_9 AS ema9_dist, close - ema_21 AS ema21_dist FROM walk
