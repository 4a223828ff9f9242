-- uses: feature_matrix, first_touch_labels
SELECT f.*, label FROM feature_matrix f JOIN first_touch_labels USING (symbol, ts) WHERE label >= 0
