-- uses: scored_sweep
SELECT 1 AS sweep_no, * FROM scored_sweep
WHERE take_profit IN (18e-4, 20e-4, 22e-4) AND threshold IN (65e-2, 70e-2)
UNION ALL
SELECT 2, * FROM scored_sweep
