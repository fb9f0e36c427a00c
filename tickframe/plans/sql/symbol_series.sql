-- uses: enrich_futures
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY file_date, seq) AS tick_no,
       row_number() OVER (PARTITION BY symbol, file_date ORDER BY seq) AS day_tick_no,
       file_date, seq, local_time, exchange_time, wmid
FROM enrich_futures
