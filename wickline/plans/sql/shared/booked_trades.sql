-- The distinct trades with a finite return, numbered from 1 per run.
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY entry_time, trade_id) AS n
FROM (SELECT DISTINCT * FROM trade_log)
WHERE isfinite(pnl)
