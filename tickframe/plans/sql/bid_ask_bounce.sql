WITH steps AS (
    SELECT file_date, symbol, seq, last - lag(last) OVER contract AS step
    FROM futures_ticks
    WHERE last > 0 AND lastsize > 0
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY seq)
), pairs AS (
    SELECT *, lag(step) OVER contract AS step_before,
           lag(nullif(step, 0) IGNORE NULLS) OVER contract AS move_before
    FROM steps
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY seq)
)
SELECT file_date, symbol, count(*) AS trades, count(*) FILTER (step != 0) AS moves,
       count(*) FILTER (step * move_before < 0) AS reversals,
       avg(step * step_before) AS autocovariance,
       CASE WHEN autocovariance < -1e-12 THEN 2 * sqrt(-autocovariance) END AS effective_spread
FROM pairs
GROUP BY file_date, symbol
