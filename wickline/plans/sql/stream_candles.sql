-- uses: messages
SELECT symbol, ts, open, high, low, close, volume, msg_id, received_at FROM messages
QUALIFY arrival = min(arrival) OVER (PARTITION BY symbol, ts)
