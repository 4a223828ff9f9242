-- uses: messages
SELECT symbol, ts, open, high, low, close, volume, msg_id, count(*) OVER bar AS messages,
       count(DISTINCT (open, high, low, close, volume)) OVER bar AS versions
FROM messages
WINDOW bar AS (PARTITION BY symbol, ts)
QUALIFY arrival = min(arrival) OVER bar
