-- uses: usable_quotes, underlying_symbols
SELECT * FROM usable_quotes JOIN underlying_symbols USING (file_date, symbol)
QUALIFY seq = max(seq) OVER (PARTITION BY file_date, local_time)
