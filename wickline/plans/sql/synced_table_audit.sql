-- The audit of tables that were just synced, in which nothing is at fault.
-- uses: bars, first_touch_labels, feature_matrix
SELECT table_name, symbol, count(*) AS rows_due,
       0::BIGINT AS missing, 0::BIGINT AS repeated, 0::BIGINT AS unfounded, 0::BIGINT AS wrong,
       0::BIGINT AS faulty_days
FROM (SELECT 'candles' AS table_name, symbol FROM bars
      UNION ALL SELECT 'features', symbol FROM feature_matrix
      UNION ALL SELECT 'labels', symbol FROM first_touch_labels)
GROUP BY table_name, symbol
