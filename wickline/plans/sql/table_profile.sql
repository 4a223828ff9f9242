WITH counts AS (
  (WITH stored AS (FROM candles) SELECT 'candles' AS table_name, * FROM ($column_counts))
  UNION ALL (WITH stored AS (FROM model_scores) SELECT 'model_scores', * FROM ($column_counts))
  UNION ALL (WITH stored AS (FROM trade_log) SELECT 'trade_log', * FROM ($column_counts))
  UNION ALL (WITH stored AS (FROM backtest_runs) SELECT 'backtest_runs', * FROM ($column_counts))
)
SELECT table_name, column_name, ordinal_position::INT AS column_no,
       replace(lower(split_part(data_type, ' ', 1)), 'varchar', 'string') AS data_type,
       counted.total AS row_count, counted.filled AS non_null
FROM counts JOIN information_schema.columns USING (table_name, column_name)
