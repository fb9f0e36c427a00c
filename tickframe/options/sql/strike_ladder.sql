-- uses: front_month_options
SELECT file_date, strike, expiry,
       row_number() OVER (PARTITION BY file_date ORDER BY strike)::INT AS strike_no,
       count(*) FILTER (instrument_class = 'KOSPI_CALL') AS call_ticks,
       count(*) FILTER (instrument_class = 'KOSPI_PUT') AS put_ticks
FROM front_month_options
GROUP BY file_date, strike, expiry
