-- uses: price_jumps
WITH RECURSIVE signals AS (
    SELECT file_date, symbol, local_time, seq, CASE WHEN up IS NULL THEN -1 ELSE 1 END AS side
    FROM price_jumps
    WHERE (up IS NULL) <> (down IS NULL)
    QUALIFY seq = min(seq) OVER (PARTITION BY file_date, symbol, local_time)
), taken AS (
    SELECT file_date, symbol, min(local_time) AS local_time FROM signals GROUP BY ALL
    UNION ALL
    SELECT file_date, symbol, min(s.local_time)
    FROM taken t JOIN signals s USING (file_date, symbol)
    WHERE s.local_time >= t.local_time + INTERVAL 60 SECOND
    GROUP BY ALL
), books AS (
    SELECT * FROM futures_ticks
    WHERE 0 < bp0 AND bp0 < ap0
    QUALIFY seq = max(seq) OVER (PARTITION BY file_date, symbol, local_time)
), orders AS (
    SELECT file_date, seq AS event_seq, s.symbol AS trigger_symbol, a.symbol AS responder_symbol,
           side, local_time + INTERVAL 500 MILLISECOND AS entry_time, multiplier
    FROM signals s
    SEMI JOIN taken USING (file_date, symbol, local_time)
    JOIN active_symbols a USING (file_date)
    JOIN contract_specs ON product = left(a.symbol, 2)
), trades AS (
    SELECT o.* EXCLUDE (multiplier),
           CASE side WHEN 1 THEN e.ap0 ELSE e.bp0 END AS entry_price,
           CASE side WHEN 1 THEN x.bp0 ELSE x.ap0 END AS exit_price,
           side * (exit_price - entry_price) * multiplier AS pnl
    FROM orders o
    ASOF JOIN books e
      ON e.file_date = o.file_date AND e.symbol = responder_symbol AND e.local_time <= entry_time
    ASOF JOIN books x
      ON x.file_date = o.file_date AND x.symbol = responder_symbol
     AND x.local_time <= entry_time + INTERVAL 60 SECOND
    WHERE epoch_us(entry_time) - epoch_us(e.local_time) < 60000000
)
SELECT *, sum(pnl) OVER (PARTITION BY trigger_symbol, responder_symbol
                         ORDER BY file_date, entry_time) AS equity
FROM trades
