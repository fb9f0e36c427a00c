SELECT seq, file_date, local_time, exchange_time, symbol, i.instrument_class, strike, expiry,
       bp0, bz0, ap0, az0, volume, last, lastsize,
       greatest((expiry - file_date)::DOUBLE, 0.5) / 365 AS years_left
FROM option_ticks JOIN instruments i USING (symbol)
WHERE i.instrument_class IN ('KOSPI_CALL', 'KOSPI_PUT') AND strike > 0 AND expiry >= file_date
