-- uses: jump_events
SELECT a.file_date, a.symbol AS trigger_symbol, b.symbol AS follower_symbol, count(*) AS pairs,
       count(*) FILTER (a.direction = b.direction) AS same_direction,
       count(DISTINCT a.seq) AS followed_ticks,
       avg(epoch_us(b.local_time) - epoch_us(a.local_time)) / 1000 AS mean_lag_ms
FROM jump_events a
JOIN jump_events b
  ON a.file_date = b.file_date AND a.symbol <> b.symbol
 AND epoch_us(b.local_time) - epoch_us(a.local_time) BETWEEN 1 AND 5000000
GROUP BY ALL
