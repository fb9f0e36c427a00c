-- uses: implied_future_quotes
WITH cells AS (
    SELECT t.file_date, t.seq, s.symbol,
           last_value(CASE WHEN t.symbol = s.symbol THEN imp_fut_bp END IGNORE NULLS) OVER w AS bid,
           last_value(CASE WHEN t.symbol = s.symbol THEN imp_fut_ap END IGNORE NULLS) OVER w AS ask
    FROM implied_future_quotes t
    JOIN (SELECT DISTINCT file_date, symbol FROM implied_future_quotes) s USING (file_date)
    WINDOW w AS (PARTITION BY t.file_date, s.symbol ORDER BY t.seq)
), boards AS (
    SELECT file_date, seq, list(symbol ORDER BY symbol) AS symbols,
           list(bid ORDER BY symbol) AS bids, list(ask ORDER BY symbol) AS asks
    FROM cells
    WHERE bid IS NOT NULL OR ask IS NOT NULL
    GROUP BY ALL
)
SELECT seq, file_date, local_time, coalesce(symbols, []) AS symbols,
       coalesce(bids, []) AS implied_bids, coalesce(asks, []) AS implied_asks
FROM front_month_options LEFT JOIN boards USING (file_date, seq)
