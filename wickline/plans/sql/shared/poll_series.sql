-- The last 200 valid entries of each distinct poll.
WITH entries AS (
  SELECT poll_id AS id, len(bars) AS entry_count, generate_subscripts(bars, 1) AS place,
         unnest(bars, recursive := true)
  FROM (SELECT DISTINCT ON (poll_id) * FROM candle_polls)
), kept AS (
  SELECT * FROM entries
  WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
    AND least(open, high, low, close) > 0 AND volume >= 0 AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC) <= 200
)
SELECT *, row_number() OVER (PARTITION BY id ORDER BY place) AS n FROM kept
