-- uses: bars, scores, volatility_regime
SELECT symbol, ts, prob, close AS price, atr_14 AS atr, atr_med, (prob >= 0.5)::INT AS predicted,
       if(prob >= 0.65, 'LONG', 'NO_TRADE') AS signal, prob > 0.65 AND high_volatility AS enter
FROM scores JOIN bars USING (symbol, ts) JOIN volatility_regime USING (symbol, ts)
