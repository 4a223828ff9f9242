-- uses: accepted_bars
WITH series AS (FROM accepted_bars)
SELECT symbol, ts, label, decided_ts FROM ($touches) WHERE decided_ts IS NOT NULL
