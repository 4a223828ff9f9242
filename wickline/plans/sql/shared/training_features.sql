-- The features of the table `series` with recursive averages.
SELECT id AS symbol,
       f.* EXCLUDE (id, n) REPLACE (r.ema9_dist AS ema9_dist, r.ema21_dist AS ema21_dist)
FROM ($window_features) f JOIN ($recursive_averages) r USING (id, n)
