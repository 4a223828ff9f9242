-- uses: scored_labels
SELECT pct::INT AS threshold_pct, count(label) AS signals, count(*) FILTER (label = 1) AS hits,
       hits / greatest(signals, 1) AS "precision",
       hits / greatest((SELECT sum(label) FROM scored_labels), 1) AS recall
FROM range(101) t(pct) LEFT JOIN scored_labels ON prob > pct / 100
GROUP BY pct
