-- uses: quoted_options, front_month_options
SELECT seq, file_date, o.symbol, local_time, u.symbol AS und_symbol, und_bid, und_ask, und
FROM quoted_options o
SEMI JOIN front_month_options USING (file_date, seq)
LEFT JOIN underlying_symbols u USING (file_date)
