-- uses: scored_splits
WITH test AS (FROM scored_splits WHERE split = 'test'),
classes AS (
  SELECT class::VARCHAR AS line, count(*) FILTER (label = class AND predicted = class) AS hits,
         count(*) FILTER (label = class) AS support,
         hits / greatest(count(*) FILTER (predicted = class), 1) AS p,
         hits / greatest(support, 1) AS r, if(hits > 0, 2 * p * r / (p + r), 0) AS f1
  FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM test)
  GROUP BY class
)
SELECT line, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'accuracy', NULL, NULL, avg((label = predicted)::INT), count(*) FROM test HAVING count(*) > 0
