-- uses: active_symbols
SELECT file_date, symbol,
       lag(local_time) OVER (PARTITION BY file_date, symbol ORDER BY local_time) AS gap_start,
       local_time AS gap_end
FROM futures_ticks SEMI JOIN active_symbols USING (file_date, symbol)
WHERE bp0 > 0 AND ap0 > 0
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) >= 60000000
