WITH pages AS (
  SELECT DISTINCT page_id, symbol, fetched_at,
         TRY_CAST(TRY_CAST(payload AS JSON) AS DOUBLE[][]) AS body
  FROM candle_pages
  WHERE regexp_full_match(replace(payload, 'null', '0'), '[-+0-9eE.,\[\]\s]*')
    AND NOT regexp_matches(payload, ',\s*\]')
), entries AS (
  SELECT page_id, symbol, fetched_at, generate_subscripts(body, 1) AS place, unnest(body) AS e
  FROM pages
  WHERE list_count(body) = len(body)
), valid AS MATERIALIZED (
  SELECT * FROM entries
  WHERE len(e) = 6 AND len([x FOR x IN e IF isfinite(x)]) = 6
    AND e[1] >= 0 AND e[1] < 253402300800000 AND e[1] % 60000 = 0
    AND least(e[2], e[3], e[4], e[5]) > 0 AND e[6] >= 0
)
SELECT symbol, make_timestamptz(e[1]::BIGINT * 1000) AS ts,
       e[2] AS open, e[3] AS high, e[4] AS low, e[5] AS close, e[6] AS volume, page_id
FROM valid
QUALIFY row_number() OVER (PARTITION BY symbol, e[1] ORDER BY fetched_at, page_id, place) = 1
