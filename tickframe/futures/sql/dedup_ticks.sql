SELECT seq, file_date, local_time, exchange_time, symbol, bp0, bz0, ap0, az0, volume, turnover,
       last, lastsize, count(*) OVER message AS copies
FROM futures_ticks
WINDOW message AS (PARTITION BY file_date, exchange_time, symbol, turnover)
QUALIFY seq = min(seq) OVER message
