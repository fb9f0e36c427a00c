SELECT file_date, first(symbol ORDER BY volume DESC, seq) AS symbol
FROM option_ticks JOIN instruments i USING (symbol)
WHERE i.instrument_class = 'KOSPI_FUT' AND volume IS NOT NULL
GROUP BY file_date
