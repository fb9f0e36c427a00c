-- uses: live_options, underlying_quotes
WITH minutes AS (
    SELECT m.*, und
    FROM (SELECT DISTINCT file_date, date_trunc('minute', local_time) AS snapshot FROM live_options) m
    ASOF LEFT JOIN underlying_quotes q
      ON q.file_date = m.file_date AND q.local_time < snapshot + INTERVAL 1 MINUTE
), used AS (
    SELECT file_date, snapshot, expiry, years_left, instrument_class, strike,
           arg_max((bp0 + ap0) / 2, (local_time, seq)) AS mid
    FROM minutes JOIN live_options USING (file_date)
    WHERE bp0 > 0 AND ap0 > 0 AND epoch_us(local_time) < epoch_us(snapshot) + 60000000
      AND (instrument_class = 'KOSPI_PUT') = (strike < und - 1e-9)
    GROUP BY ALL
), gaps AS (
    SELECT *, lag(strike) OVER ladder AS below, lead(strike) OVER ladder AS above,
           coalesce((above - below) / 2, above - strike, strike - below) AS gap
    FROM used
    WINDOW ladder AS (PARTITION BY file_date, snapshot, expiry ORDER BY strike)
), terms AS (
    SELECT file_date, snapshot, expiry, years_left, sum(2 * mid * gap / strike ^ 2) AS total
    FROM gaps
    GROUP BY ALL
    HAVING count(DISTINCT instrument_class) = 2
)
SELECT m.*, a.expiry AS near_expiry, b.expiry AS next_expiry,
       100 * sqrt(coalesce(
           (a.total * (b.years_left - 30 / 365) + b.total * (30 / 365 - a.years_left))
           / (b.years_left - a.years_left) / (30 / 365),
           a.total / a.years_left, b.total / b.years_left)) AS vol_index
FROM minutes m
ASOF LEFT JOIN terms a
  ON a.file_date = m.file_date AND a.snapshot = m.snapshot AND a.expiry <= m.file_date + 30
ASOF LEFT JOIN terms b
  ON b.file_date = m.file_date AND b.snapshot = m.snapshot AND b.expiry > m.file_date + 30
