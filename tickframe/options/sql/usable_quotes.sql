SELECT file_date, symbol, seq, local_time, bp0 AS und_bid, ap0 AS und_ask,
       CASE WHEN ap0 - bp0 > 0.075::DOUBLE THEN (bp0 + ap0) / 2
            ELSE (bp0 * az0 + ap0 * bz0) / (bz0 + az0) END AS und
FROM option_ticks
WHERE bp0 > 0 AND ap0 > 0 AND bz0 + az0 > 0
