-- uses: poll_features, feature_matrix
WITH served AS (
  FROM poll_features
  UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (poll_id, symbol, polled_at, ts))))
), trained AS (
  FROM feature_matrix UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, ts))))
)
SELECT symbol, feature, count(*) AS pairs, avg(abs(served.value - trained.value)) AS mean_abs_diff,
       max(abs(served.value - trained.value)) AS max_abs_diff
FROM served JOIN trained USING (symbol, ts, feature)
GROUP BY symbol, feature
