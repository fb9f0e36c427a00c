-- uses: clocked_ticks
WITH followed AS (
    SELECT *, lead(seq) OVER contract AS resumed_seq, lead(clock) OVER contract AS resumed_time
    FROM clocked_ticks
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY seq)
), advances AS (
    SELECT file_date, clock, min(seq) AS seq FROM clocked_ticks GROUP BY ALL
)
SELECT t.seq AS last_seq, t.file_date, symbol, t.clock AS silent_since,
       a.seq AS alert_seq, a.clock AS alert_time, resumed_seq, resumed_time
FROM followed t
ASOF JOIN advances a
  ON a.file_date = t.file_date AND epoch_us(t.clock) + 60000000 <= epoch_us(a.clock)
WHERE resumed_seq IS NULL OR a.seq <= resumed_seq
