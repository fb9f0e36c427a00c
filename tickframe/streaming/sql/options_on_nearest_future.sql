-- uses: live_options, usable_quotes
WITH nearest AS (
    SELECT file_date, first(symbol ORDER BY expiry, symbol) AS symbol
    FROM (SELECT DISTINCT file_date FROM option_ticks)
    JOIN instruments ON instrument_class = 'KOSPI_FUT' AND expiry >= file_date
    GROUP BY file_date
), quotes AS (
    SELECT * FROM usable_quotes JOIN nearest USING (file_date, symbol)
)
SELECT o.*, und
FROM live_options o ASOF LEFT JOIN quotes q ON q.file_date = o.file_date AND q.seq < o.seq
