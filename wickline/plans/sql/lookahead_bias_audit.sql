-- uses: trade_ledger
WITH expected AS (
  SELECT {symbol: symbol, variant: unnest(['all', 'resolved'])} AS id, entry_time AS n, pnl, result
  FROM trade_ledger
), ledger AS (FROM expected WHERE id.variant = 'all' OR result <> 'timeout')
SELECT unnest(id), * EXCLUDE (id) FROM ($metrics)
