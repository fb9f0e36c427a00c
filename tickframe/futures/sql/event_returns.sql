-- uses: jump_events, enrich_futures, study_offsets
WITH prices AS (
    SELECT file_date, symbol, local_time, arg_max(wmid, seq) AS wmid
    FROM enrich_futures
    WHERE wmid IS NOT NULL
    GROUP BY ALL
), probes AS (
    SELECT j.file_date, j.symbol AS trigger_symbol, j.seq AS event_seq, direction, size,
           a.symbol AS responder_symbol, offset_ms, local_time + to_milliseconds(offset_ms) AS due
    FROM jump_events j JOIN active_symbols a USING (file_date), study_offsets
), found AS (
    SELECT q.*, p.wmid
    FROM probes q
    ASOF LEFT JOIN prices p
      ON p.file_date = q.file_date AND p.symbol = q.responder_symbol AND p.local_time <= q.due
)
SELECT file_date, f.trigger_symbol, event_seq, direction, responder_symbol, f.offset_ms,
       (f.wmid - origin.wmid) / tick_size AS move_ticks, f.size / tick_size AS jump_ticks
FROM found f
JOIN found origin USING (file_date, event_seq, direction, responder_symbol)
LEFT JOIN contract_specs ON product = left(f.trigger_symbol, 2)
WHERE origin.offset_ms = 0 AND f.offset_ms <> 0
