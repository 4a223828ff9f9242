-- uses: training_set, scores
SELECT split, label, prob, (prob >= 0.5)::INT AS predicted
FROM training_set JOIN scores USING (symbol, ts)
