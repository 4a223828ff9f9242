-- uses: bars
WITH series AS (FROM bars)
SELECT * EXCLUDE (decided_ts) FROM ($touches)
