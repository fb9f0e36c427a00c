-- uses: price_jumps
WITH gaps AS (
    SELECT *, row_number() OVER market AS place,
           epoch_us(local_time) - epoch_us(lag(local_time) OVER market) AS gap
    FROM price_jumps
    WINDOW market AS (PARTITION BY file_date ORDER BY local_time, seq)
), chained AS (
    SELECT *, count(*) FILTER (gap > 5000000) OVER (PARTITION BY file_date ORDER BY place) AS burst
    FROM gaps
), entries AS (
    SELECT *, place = min(place) OVER (PARTITION BY file_date, burst, symbol) AS enters FROM chained
)
SELECT file_date, arg_min(seq, place) AS first_seq, arg_min(symbol, place) AS first_symbol,
       min(local_time) AS first_time, max(local_time) AS last_time,
       count(*) AS jumps, count(up) AS up_jumps, count(down) AS down_jumps,
       list(symbol ORDER BY place) FILTER (enters) AS symbols
FROM entries
GROUP BY file_date, burst
