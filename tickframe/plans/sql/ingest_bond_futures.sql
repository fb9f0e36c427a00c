-- uses: loadable_dumps
SELECT file_date, seq, local_time_ns, local_time, exchange_time, symbol, instrument_class,
       bp0, bz0, ap0, az0, volume, last, lastsize
FROM parsed_lines JOIN instruments USING (symbol)
WHERE file_id IN (SELECT file_id FROM loadable_dumps WHERE dataset = 'bonds' AND is_new)
  AND instrument_class = 'KOSPI_CNCFUT'
