WITH trades AS (
    SELECT * FROM futures_ticks
    WHERE last > 0 AND lastsize > 0
    QUALIFY seq = min(seq) OVER (PARTITION BY file_date, exchange_time, symbol, turnover)
), levels AS (
    SELECT file_date, symbol, last AS price, sum(lastsize)::BIGINT AS lots FROM trades GROUP BY ALL
)
SELECT *, sum(lots) OVER (PARTITION BY file_date, symbol)::BIGINT AS total_lots
FROM levels
QUALIFY 20 * lots >= total_lots
