-- uses: first_touch_labels, backfill_candles
WITH series AS (SELECT * FROM backfill_candles WHERE action <> 'unrepaired')
SELECT symbol, ts, CASE WHEN old.label IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       old.label AS old_label, new.label AS new_label
FROM ($touches) new LEFT JOIN first_touch_labels old USING (symbol, ts)
WHERE old.label IS DISTINCT FROM new.label
