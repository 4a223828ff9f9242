-- uses: scored_labels
SELECT symbol, count(*) AS row_count, avg(label) AS hit_rate, avg(prob) AS mean_prob,
       (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
         / nullif(sum(label) * sum(1 - label), 0) AS auc,
       avg(-ln(greatest(if(label = 1, prob, 1 - prob), 1e-15))) AS log_loss
FROM (
  SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
  FROM scored_labels
  WINDOW w AS (PARTITION BY symbol ORDER BY prob)
)
GROUP BY symbol
