-- uses: scored_splits
WITH bins AS (
  SELECT unnest([1, 2, 3, 4, 5, 6]) AS bin_no,
         unnest([0, 0.55, 0.6, 0.65, 0.7, 0.8])::DOUBLE AS bin_lo,
         unnest([0.55, 0.6, 0.65, 0.7, 0.8, 1])::DOUBLE AS bin_hi
)
SELECT bin_no, bin_lo, bin_hi, count(label) AS row_count, avg(label) AS hit_rate
FROM bins LEFT JOIN scored_splits ON split = 'val' AND prob > bin_lo AND prob <= bin_hi
GROUP BY bin_no, bin_lo, bin_hi
