-- uses: enrich_futures
WITH priced AS (
    SELECT *, row_number() OVER (PARTITION BY file_date, symbol ORDER BY local_time, seq) AS place
    FROM enrich_futures
    WHERE wmid IS NOT NULL
), paths AS (
    SELECT t.seq, t.file_date, t.symbol, t.local_time, p.place, p.seq AS exit_seq,
           (p.wmid - t.wmid) / t.tick_size AS move_ticks,
           epoch_us(p.local_time) - epoch_us(t.local_time) AS held_us
    FROM priced t
    LEFT JOIN priced p
      ON p.file_date = t.file_date AND p.symbol = t.symbol AND p.place > t.place
     AND epoch_us(p.local_time) <= epoch_us(t.local_time) + 300000000
)
SELECT seq, file_date, symbol, local_time,
       (move_ticks >= 2.999999)::INTEGER - (move_ticks <= -2.999999)::INTEGER AS label,
       exit_seq, move_ticks, held_us
FROM paths
QUALIFY row_number() OVER (
    PARTITION BY file_date, seq
    ORDER BY CASE WHEN abs(move_ticks) >= 2.999999 THEN place END NULLS LAST, place DESC
) = 1
