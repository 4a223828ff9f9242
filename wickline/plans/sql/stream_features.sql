-- uses: accepted_bars
WITH series AS (SELECT symbol AS id, * FROM accepted_bars)
SELECT id AS symbol, * EXCLUDE (id, n) FROM ($window_features)
