-- uses: incremental_candles
WITH series AS MATERIALIZED (
  SELECT symbol AS id, *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
  FROM incremental_candles
)
SELECT * FROM ($training_features)
SEMI JOIN (SELECT * FROM incremental_candles WHERE origin = 'new') USING (symbol, ts)
