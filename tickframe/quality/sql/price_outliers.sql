-- uses: enrich_futures
WITH compared AS (
    SELECT *, median(wmid) OVER nearby AS local_median, mad(wmid) OVER nearby AS usual_distance
    FROM enrich_futures
    WHERE wmid IS NOT NULL
    WINDOW nearby AS (PARTITION BY file_date, symbol ORDER BY local_time, seq
                      ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
)
SELECT seq, file_date, symbol, local_time, wmid, local_median,
       (wmid - local_median) / tick_size AS deviation_ticks,
       1.4826 * usual_distance / tick_size AS scale_ticks,
       abs(deviation_ticks) > greatest(5 * scale_ticks, 3) + 1e-6 AS is_outlier
FROM compared
