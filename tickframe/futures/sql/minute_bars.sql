-- uses: stream_minute_bars
WITH bars AS (
    SELECT * EXCLUDE (top_volume),
           coalesce(max(top_volume) OVER (PARTITION BY file_date, symbol ORDER BY minute_start), 0)
           AS cum_volume
    FROM stream_minute_bars
)
SELECT *, cum_volume - lag(cum_volume, 1, 0) OVER contract AS lots
FROM bars
WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY minute_start)
