-- uses: booked_trades
WITH ledger AS (SELECT run_id AS id, * FROM booked_trades),
expected AS (SELECT id, max(entry_time) AS last_entry_time FROM ledger GROUP BY id)
SELECT id AS run_id, * EXCLUDE (id, max_drawdown) FROM ($metrics) JOIN expected USING (id)
