WITH quotes AS (
    SELECT seq, file_date, symbol, local_time,
           epoch_us(local_time) - epoch_us(lag(local_time) OVER contract) AS gap_us,
           bp0 - lag(ap0) OVER contract AS above, lag(bp0) OVER contract - ap0 AS below
    FROM futures_ticks
    WHERE bp0 > 0 AND ap0 > 0
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY seq)
)
SELECT seq, file_date, symbol, local_time, gap_us,
       coalesce(gap_us < 60000000, false) AS contiguous,
       CASE WHEN contiguous AND above > 0 THEN above END AS up,
       CASE WHEN contiguous AND below > 0 THEN below END AS down
FROM quotes
