-- uses: quote_steps, active_symbols
SELECT seq, file_date, symbol, local_time, up, down
FROM quote_steps SEMI JOIN active_symbols USING (file_date, symbol)
WHERE up IS NOT NULL OR down IS NOT NULL
