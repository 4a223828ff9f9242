-- The distinct valid feed messages, numbered in order of arrival.
SELECT *, row_number() OVER (ORDER BY received_at, msg_id) AS arrival
FROM (SELECT DISTINCT * FROM candle_feed)
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
  AND least(open, high, low, close) > 0 AND volume >= 0
