WITH steps AS (
    SELECT *, max(CASE WHEN turnover IS NOT NULL THEN volume END) OVER earlier AS volume_before,
           last_value(CASE WHEN bp0 > 0 AND ap0 > 0 THEN (bp0 + ap0) / 2 END IGNORE NULLS)
           OVER earlier AS prior_mid
    FROM futures_ticks
    WINDOW earlier AS (PARTITION BY file_date, symbol ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), trades AS (
    SELECT *, volume - lag(volume, 1, 0) OVER contract AS lots,
           turnover - lag(turnover, 1, 0) OVER contract AS traded_value
    FROM steps
    WHERE turnover IS NOT NULL AND volume > coalesce(volume_before, 0)
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY seq)
)
SELECT seq, file_date, symbol, local_time, lots, traded_value,
       traded_value / lots / multiplier AS price, prior_mid,
       CASE WHEN price - prior_mid > 1e-6 THEN 'buy'
            WHEN prior_mid - price > 1e-6 THEN 'sell' ELSE 'unknown' END AS side
FROM trades LEFT JOIN contract_specs ON product = left(symbol, 2)
