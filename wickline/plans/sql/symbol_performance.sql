-- uses: bars, trade_ledger
WITH ledger AS (SELECT symbol AS id, entry_time AS n, pnl FROM trade_ledger),
expected AS (SELECT symbol AS id FROM bars)
SELECT id AS symbol, * EXCLUDE (id) FROM ($metrics)
