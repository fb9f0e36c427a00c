WITH standing AS (
    SELECT *, least(60000000, coalesce(epoch_us(lead(local_time) OVER contract)
                                       - epoch_us(local_time), 0))
              * coalesce(bp0 > 0 AND ap0 > bp0 AND bz0 + az0 IS NOT NULL, false)::INT AS stood
    FROM futures_ticks
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY local_time, seq)
)
SELECT file_date, symbol, sum(stood)::BIGINT AS quoted_us,
       sum(stood * (ap0 - bp0) / tick_size) / nullif(sum(stood), 0) AS mean_spread_ticks,
       sum(stood * (ap0 - bp0 <= 1.5 * tick_size)::INT) / nullif(sum(stood), 0) AS tight_share,
       sum(stood * (bz0 + az0)) / nullif(sum(stood), 0) AS mean_depth
FROM standing LEFT JOIN contract_specs ON product = left(symbol, 2)
GROUP BY file_date, symbol
