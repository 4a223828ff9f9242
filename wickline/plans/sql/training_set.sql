-- uses: labeled_features
SELECT * EXCLUDE (n, total),
       CASE WHEN n <= floor(total * 70e-2) THEN 'train'
            WHEN n <= floor(total * 85e-2) THEN 'val' ELSE 'test' END AS split
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n,
         count(*) OVER (PARTITION BY symbol) AS total
  FROM labeled_features
)
