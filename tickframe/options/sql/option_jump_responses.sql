-- uses: front_month_options, underlying_symbols, study_offsets
WITH steps AS (
    SELECT file_date, seq, local_time,
           bp0 > lag(ap0) OVER future AS rose, ap0 < lag(bp0) OVER future AS fell
    FROM option_ticks JOIN underlying_symbols USING (file_date, symbol)
    WHERE bp0 > 0 AND ap0 > 0
    WINDOW future AS (PARTITION BY file_date ORDER BY seq)
    QUALIFY epoch_us(local_time) - epoch_us(lag(local_time) OVER future) < 60000000
), jumps AS (
    SELECT *, 'up' AS direction FROM steps WHERE rose
    UNION ALL
    SELECT *, 'down' FROM steps WHERE fell
), mids AS (
    SELECT file_date, symbol, local_time, arg_max((bp0 + ap0) / 2, seq) AS mid
    FROM front_month_options
    WHERE bp0 > 0 AND ap0 > 0
    GROUP BY ALL
), probes AS (
    SELECT *, local_time + to_milliseconds(offset_ms) AS due
    FROM jumps
    JOIN (SELECT DISTINCT file_date, symbol FROM front_month_options) USING (file_date),
         study_offsets
), found AS (
    SELECT q.*, m.mid
    FROM probes q
    ASOF LEFT JOIN mids m
      ON m.file_date = q.file_date AND m.symbol = q.symbol AND m.local_time <= q.due
)
SELECT file_date, direction, symbol, f.offset_ms,
       count(f.mid - origin.mid) AS responses, avg(f.mid - origin.mid) AS mean_move
FROM found f JOIN found origin USING (file_date, seq, direction, symbol)
WHERE origin.offset_ms = 0 AND f.offset_ms <> 0
GROUP BY ALL
