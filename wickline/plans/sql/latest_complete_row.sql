-- uses: latest_candles
WITH series AS (
  SELECT symbol AS id, *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
  FROM latest_candles
  WHERE recency <= 200
)
SELECT symbol, ts, recency - 1 AS bars_behind, f.* EXCLUDE (id, n, ts)
FROM ($window_features) f JOIN series USING (id, n, ts)
QUALIFY n = max(n) OVER (PARTITION BY id)
