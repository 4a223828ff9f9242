WITH series AS MATERIALIZED ($poll_series)
SELECT id AS poll_id, symbol, polled_at, f.* EXCLUDE (id, n)
FROM ($window_features) f
SEMI JOIN (SELECT * FROM series WHERE place = entry_count) USING (id, n)
JOIN (SELECT DISTINCT poll_id AS id, symbol, polled_at FROM candle_polls) USING (id)
