-- The distinct trades with usable prices and their gross return g, numbered from 1 per run.
SELECT * EXCLUDE (pnl, leverage), (exit_price - entry_price) / entry_price AS g,
       row_number() OVER (PARTITION BY run_id ORDER BY entry_time, trade_id) AS n
FROM (SELECT DISTINCT * FROM trade_log)
WHERE isfinite(entry_price) AND isfinite(exit_price) AND entry_price > 0 AND exit_price > 0
