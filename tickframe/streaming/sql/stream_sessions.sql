WITH gaps AS (
    SELECT *, epoch_us(local_time) - epoch_us(lag(local_time) OVER market) AS gap
    FROM futures_ticks
    WINDOW market AS (PARTITION BY file_date ORDER BY local_time, seq)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1200000000) OVER market AS session
    FROM gaps
    WINDOW market AS (PARTITION BY file_date ORDER BY local_time, seq)
)
SELECT file_date, min(local_time) AS first_time, max(local_time) AS last_time,
       count(*) AS ticks, count(DISTINCT symbol) AS symbols
FROM numbered
GROUP BY file_date, session
