SELECT 'futures' AS market, * EXCLUDE (turnover),
       left(symbol, 2) IN (SELECT product FROM contract_specs) AS known
FROM futures_ticks
UNION ALL
SELECT 'options', *, symbol IN (SELECT symbol FROM instruments) FROM option_ticks
