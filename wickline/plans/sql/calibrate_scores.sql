-- A level's fitted value is the greatest, over all first levels up to it, of the least mean label
-- from that first level through any last level from it on.
-- uses: scores, training_set
WITH scored AS MATERIALIZED (
  SELECT symbol, ts, split, label, prob FROM scores LEFT JOIN training_set USING (symbol, ts)
), levels AS MATERIALIZED (
  SELECT prob, count(*) AS n, sum(label) AS hits,
         sum(count(*)) OVER (ORDER BY prob) AS n_through,
         sum(sum(label)) OVER (ORDER BY prob) AS hits_through
  FROM scored WHERE split = 'val' GROUP BY prob
), spans AS (
  SELECT b.prob,
         min((b.hits_through - a.hits_through + a.hits) / (b.n_through - a.n_through + a.n))
           OVER (PARTITION BY a.prob ORDER BY b.prob DESC) AS least_mean
  FROM levels a JOIN levels b ON a.prob <= b.prob
), fitted AS MATERIALIZED (
  SELECT prob AS x, max(least_mean) AS y FROM spans GROUP BY prob
)
SELECT s.*, coalesce(lo.y + (hi.y - lo.y) * (prob - lo.x) / (hi.x - lo.x), lo.y, hi.y) AS calibrated
FROM scored s
ASOF LEFT JOIN fitted lo ON s.prob >= lo.x
ASOF LEFT JOIN fitted hi ON s.prob < hi.x
WHERE calibrated IS NOT NULL
