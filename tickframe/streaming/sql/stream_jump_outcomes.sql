-- uses: stream_price_jumps, event_returns
SELECT DISTINCT event_seq, j.file_date, symbol, offset_ms, move_ticks
FROM stream_price_jumps j
JOIN event_returns r ON r.file_date = j.file_date AND event_seq = seq AND responder_symbol = symbol
WHERE offset_ms > 0
