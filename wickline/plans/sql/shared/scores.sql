-- The distinct scores that are proper probabilities.
SELECT DISTINCT symbol, ts, prob FROM model_scores WHERE isfinite(prob) AND prob BETWEEN 0 AND 1
