-- uses: scored_splits
SELECT split, count(*) FILTER (predicted = 1 AND label = 1) AS true_pos,
       count(*) FILTER (predicted = 1 AND label = 0) AS false_pos,
       count(*) FILTER (predicted = 0 AND label = 1) AS false_neg,
       count(*) FILTER (predicted = 0 AND label = 0) AS true_neg,
       true_pos / greatest(true_pos + false_pos, 1) AS "precision",
       true_pos / greatest(true_pos + false_neg, 1) AS recall
FROM (VALUES ('val'), ('test')) s(split) LEFT JOIN scored_splits USING (split)
GROUP BY split
