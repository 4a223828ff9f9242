-- uses: bars
WITH series AS (SELECT symbol AS id, * FROM bars)
SELECT id AS symbol, * EXCLUDE (id, n) FROM ($window_features)
