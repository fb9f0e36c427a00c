-- uses: price_jumps, jump_report
WITH entries AS (
    SELECT DISTINCT j.file_date, j.symbol AS trigger_symbol, unnest(['up', 'down']) AS direction,
           a.symbol AS responder_symbol
    FROM price_jumps j JOIN active_symbols a ON a.file_date = j.file_date
)
SELECT file_date, trigger_symbol, direction, responder_symbol,
       count(DISTINCT event_seq) AS events, min(event_seq) AS first_seq, max(event_seq) AS last_seq,
       count(move_ticks) AS moves, coalesce(sum(abs(move_ticks)), 0) AS abs_move_sum
FROM entries LEFT JOIN jump_report USING (file_date, trigger_symbol, direction, responder_symbol)
GROUP BY ALL
