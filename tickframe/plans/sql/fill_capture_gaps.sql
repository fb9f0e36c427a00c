-- uses: reload_futures_days
WITH offered AS (
    SELECT * EXCLUDE (origin) FROM reload_futures_days WHERE origin = 'dump'
), in_gaps AS (
    SELECT b.*
    FROM offered b
    ASOF LEFT JOIN futures_ticks p
      ON p.file_date = b.file_date AND p.symbol = b.symbol AND b.local_time >= p.local_time
    ASOF LEFT JOIN futures_ticks n
      ON n.file_date = b.file_date AND n.symbol = b.symbol AND b.local_time <= n.local_time
    WHERE coalesce(epoch_us(n.local_time) - epoch_us(p.local_time) >= 60000000, true)
), missed AS (
    SELECT b.*
    FROM in_gaps b
    ANTI JOIN futures_ticks t
      ON t.file_date = b.file_date AND t.symbol = b.symbol
     AND t.exchange_time IS NOT DISTINCT FROM b.exchange_time
     AND t.turnover IS NOT DISTINCT FROM b.turnover
), merged AS (
    SELECT *, 'primary' AS origin,
           max(local_time) OVER (PARTITION BY file_date ORDER BY seq) AS reached
    FROM futures_ticks
    UNION ALL BY NAME
    SELECT *, 'backup' AS origin, local_time AS reached FROM missed
)
SELECT CASE WHEN file_date IN (SELECT file_date FROM missed)
            THEN row_number() OVER (PARTITION BY file_date ORDER BY reached, origin DESC, m.seq)
            ELSE m.seq END AS seq,
       file_date, local_time, exchange_time, symbol, bp0, bz0, ap0, az0, volume, turnover, last,
       lastsize, origin, m.seq AS source_seq
FROM merged m
