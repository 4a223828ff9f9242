-- uses: bars
SELECT * EXCLUDE (n), row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INT AS recency
FROM bars
QUALIFY recency <= 500
