-- uses: messages
WITH minutes AS (
  SELECT symbol, received_at, date_trunc('minute', ts) AS present,
         max(present) OVER (
           PARTITION BY symbol ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS before
  FROM messages
), gaps AS (
  SELECT symbol, before + INTERVAL 1 MINUTE AS gap_start, present - INTERVAL 1 MINUTE AS gap_end,
         date_diff('minute', before, present) - 1 AS missing, received_at AS detected_at
  FROM minutes WHERE missing > 0
)
SELECT gaps.*, count(DISTINCT present) AS filled
FROM gaps
LEFT JOIN minutes ON minutes.symbol = gaps.symbol AND present BETWEEN gap_start AND gap_end
GROUP BY ALL
