-- uses: serving_features, first_touch_labels
SELECT symbol, label, count(*) AS row_count, count(*) / sum(count(*)) OVER w AS share,
       if(label >= 0, count(*) / sum(count_if(label >= 0)) OVER w, NULL) AS resolved_share,
       row_number() OVER (w ORDER BY count(*) DESC, label)::INT AS frequency_rank
FROM first_touch_labels SEMI JOIN serving_features USING (symbol, ts)
GROUP BY symbol, label
WINDOW w AS (PARTITION BY symbol)
