-- uses: both_markets
WITH steps AS (
    SELECT *, lag(local_time) OVER (PARTITION BY market, file_date ORDER BY seq) AS time_before,
           lag(volume IGNORE NULLS) OVER (PARTITION BY market, file_date, symbol ORDER BY seq)
           AS volume_before
    FROM both_markets
)
SELECT market, file_date, count(*) AS ticks, count(DISTINCT symbol) AS symbols,
       count(*) FILTER ((bp0 > 0 AND ap0 > 0) IS NOT TRUE) AS not_two_sided,
       count(*) FILTER (ap0 > 0 AND bp0 > ap0) AS crossed,
       count(*) FILTER (exchange_time IS NULL) AS no_exchange_time,
       count(*) FILTER (NOT known) AS unknown_symbol,
       count(*) FILTER (local_time < time_before) AS clock_steps_back,
       count(*) FILTER (volume < volume_before) AS volume_drops
FROM steps
GROUP BY ALL
