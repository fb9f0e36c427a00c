-- uses: dedup_ticks, day_start
WITH rolled AS (
    SELECT seq, file_date, symbol, exchange_time, exchange_time < d.day_start AS rolled,
           exchange_time + to_hours(24 * (exchange_time < d.day_start)::INT) AS moved
    FROM dedup_ticks JOIN day_start d USING (file_date)
    WHERE exchange_time IS NOT NULL
), nudged AS (
    SELECT *, coalesce(moved = lag(moved) OVER contract, false) AS nudged
    FROM rolled
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY moved, seq)
), placed AS (
    SELECT *, moved + to_milliseconds(500 * nudged::INT) AS ts FROM nudged
)
SELECT seq, file_date, symbol, exchange_time, ts, rolled, nudged,
       seq = max(seq) OVER (PARTITION BY file_date, symbol, ts) AS kept
FROM placed
