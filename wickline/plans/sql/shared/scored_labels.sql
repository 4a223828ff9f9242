-- uses: first_touch_labels, scores
SELECT symbol, label, prob FROM first_touch_labels JOIN scores USING (symbol, ts) WHERE label >= 0
