-- uses: quote_gaps, feed_outages
WITH spans AS (
    SELECT file_date, symbol, min(local_time) AS span_start, max(local_time) AS span_end,
           false AS silent
    FROM futures_ticks SEMI JOIN active_symbols USING (file_date, symbol)
    WHERE bp0 > 0 AND ap0 > 0
    GROUP BY file_date, symbol
    UNION ALL
    SELECT file_date, symbol, gap_start, gap_end, true FROM quote_gaps
), starts AS (
    SELECT s.*, span_start AS piece_start
    FROM spans s
    ANTI JOIN feed_outages o
      ON o.file_date = s.file_date AND start_time <= span_start AND span_start < end_time
    WHERE span_start < span_end
    UNION ALL
    SELECT s.*, end_time
    FROM spans s
    JOIN feed_outages o
      ON o.file_date = s.file_date AND span_start < end_time AND end_time < span_end
), pieces AS (
    SELECT s.*, epoch_us(least(span_end, min(start_time))) - epoch_us(piece_start) AS piece_us
    FROM starts s
    LEFT JOIN feed_outages o ON o.file_date = s.file_date AND start_time > piece_start
    GROUP BY s.file_date, symbol, span_start, span_end, silent, piece_start
)
SELECT file_date, symbol,
       (sum(piece_us) FILTER (NOT silent))::BIGINT AS open_us,
       coalesce(sum(piece_us) FILTER (silent), 0)::BIGINT AS silent_us,
       count(*) FILTER (silent) AS silences,
       max(piece_us) FILTER (silent) AS longest_silence_us,
       1 - silent_us / open_us AS uptime
FROM pieces
GROUP BY file_date, symbol
