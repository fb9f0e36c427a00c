-- uses: both_markets
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market, file_date ORDER BY seq) AS place
    FROM both_markets
), shifted AS (
    SELECT *, max(epoch_us(local_time) - place) OVER (PARTITION BY market, file_date ORDER BY seq)
              + place - epoch_us(local_time) AS shift_us
    FROM numbered
)
SELECT market, seq, file_date, local_time, local_time + to_microseconds(shift_us) AS repaired_time,
       shift_us
FROM shifted
