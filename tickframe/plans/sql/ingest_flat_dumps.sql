-- uses: ingest_futures
WITH shifted AS (
    SELECT *, max(epoch_us(local_time) - seq) OVER (PARTITION BY file_date ORDER BY seq)
              + seq - epoch_us(local_time) AS shift_us
    FROM ingest_futures
)
SELECT file_date, seq, local_time_ns, local_time + to_microseconds(shift_us) AS local_time, shift_us,
       exchange_time, symbol, bp0, bz0, ap0, az0, volume, turnover, last, lastsize
FROM shifted
