-- uses: quote_steps, active_symbols
SELECT file_date, symbol, daily_volume, count(seq) AS quotes,
       count(*) FILTER (contiguous) AS contiguous_quotes,
       count(up) AS up_jumps, count(down) AS down_jumps,
       max(greatest(up, down) / tick_size) AS largest_ticks
FROM active_symbols
LEFT JOIN quote_steps USING (file_date, symbol)
LEFT JOIN contract_specs ON product = left(symbol, 2)
GROUP BY ALL
