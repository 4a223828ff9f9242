-- The feed messages that are later than all before them, numbered from 1 per symbol.
-- uses: messages
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
FROM (
  SELECT * FROM messages
  QUALIFY coalesce(ts > max(ts) OVER (
    PARTITION BY symbol ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ), true)
)
