-- uses: booked_trades
WITH ledger AS (SELECT run_id AS id, * FROM booked_trades)
SELECT run_id, timezone('UTC', entry_time)::DATE AS trade_date, count(*) AS total_trades,
       count(*) FILTER (pnl > 0) AS wins, count(*) FILTER (result = 'tp') AS tp_trades,
       count(*) FILTER (result = 'sl') AS sl_trades,
       count(*) FILTER (result = 'timeout') AS timeouts,
       product(1 + pnl) - 1 AS day_return, arg_max(equity, n) AS equity
FROM ($curves)
GROUP BY run_id, trade_date
