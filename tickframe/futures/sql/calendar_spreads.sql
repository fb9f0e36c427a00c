-- uses: session_panels
WITH spreads AS (
    SELECT a.file_date, a.session, a.ts, product,
           a.symbol AS leader_symbol, b.symbol AS runner_up_symbol,
           a.p_0 - b.p_0 AS spread, (a.p_0 - b.p_0) / tick_size AS spread_ticks
    FROM session_panels a
    JOIN session_panels b
      ON a.file_date = b.file_date AND a.ts = b.ts AND left(a.symbol, 2) = left(b.symbol, 2)
    JOIN contract_specs ON product = left(a.symbol, 2)
    WHERE a.is_leader AND NOT b.is_leader AND a.p_0 IS NOT NULL AND b.p_0 IS NOT NULL
)
SELECT *, avg(spread) OVER (PARTITION BY file_date, session, product ORDER BY epoch_us(ts)
                            RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS trailing_mean
FROM spreads
