SELECT seq, file_date, local_time, exchange_time, symbol, left(symbol, 2) AS product,
       multiplier, tick_size,
       turnover / nullif(volume, 0) / multiplier AS vwap,
       CASE WHEN bp0 > 0 AND ap0 > 0 AND bz0 + az0 > 0 AND tick_size IS NOT NULL THEN
           CASE WHEN ap0 - bp0 > 1.5 * tick_size THEN (bp0 + ap0) / 2
                ELSE (bp0 * az0 + ap0 * bz0) / (bz0 + az0) END
       END AS wmid
FROM futures_ticks
LEFT JOIN contract_specs ON contract_specs.product = left(symbol, 2)
