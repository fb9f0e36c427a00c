WITH records AS (
    SELECT seq, file_date, left(symbol, 2) AS product, local_time, symbol, volume
    FROM futures_ticks
    QUALIFY volume > coalesce(max(volume) OVER (
        PARTITION BY file_date, left(symbol, 2) ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT *, lag(symbol) OVER (PARTITION BY file_date, product ORDER BY seq) AS previous_symbol
FROM records
QUALIFY symbol IS DISTINCT FROM previous_symbol
