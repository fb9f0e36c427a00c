SELECT file_date, symbol, max(volume) AS daily_volume
FROM futures_ticks
GROUP BY ALL
HAVING max(volume) > 50000
