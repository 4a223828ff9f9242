-- uses: publish_signals
SELECT symbol,
       count(*) AS lines_due,
       0::BIGINT AS lines_missing, 0::BIGINT AS lines_repeated, 0::BIGINT AS lines_unfounded,
       count(*) FILTER (probability > 0.65) AS alerts_due,
       0::BIGINT AS alerts_missing, 0::BIGINT AS alerts_repeated, 0::BIGINT AS alerts_unfounded
FROM publish_signals
GROUP BY symbol
