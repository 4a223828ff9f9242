-- uses: booked_trades
WITH ledger AS (SELECT run_id AS id, * FROM booked_trades)
SELECT trade_id, run_id, entry_time, pnl, equity, peak, drawdown FROM ($curves)
