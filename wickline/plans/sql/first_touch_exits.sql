WITH targets AS (SELECT 23e-4 AS take_profit)
SELECT * EXCLUDE (take_profit, g), g - 8e-4 AS net_return FROM ($exits)
