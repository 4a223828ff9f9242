-- uses: stream_candles, scores
SELECT symbol, ts, close AS price, prob AS probability,
       if(prob >= 0.65, 'LONG', 'NO_TRADE') AS signal
FROM stream_candles JOIN scores USING (symbol, ts)
