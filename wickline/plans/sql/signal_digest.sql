-- uses: publish_signals
SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', logged_at))) AS hour_start,
       count(*) AS lines, avg(probability) AS mean_probability,
       count(*) FILTER (probability > 0.65) AS alerts,
       max(logged_at) FILTER (probability > 0.65) AS last_alert_at
FROM publish_signals
GROUP BY ALL
