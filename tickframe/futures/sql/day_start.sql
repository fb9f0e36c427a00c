SELECT file_date, local_time AS day_start,
       strftime(make_timestamp(epoch_us(local_time)) + INTERVAL 8 HOUR, '%Y%m%d') AS trade_date
FROM futures_ticks
QUALIFY seq = min(seq) OVER (PARTITION BY file_date)
