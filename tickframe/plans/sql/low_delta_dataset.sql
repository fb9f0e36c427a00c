-- uses: modelled_options
SELECT seq, file_date, local_time, symbol, instrument_class, strike, bp0, ap0,
       theo_bid, theo_ask, delta, vega, raw_vol
FROM modelled_options
WHERE abs(delta) > 0.02 AND abs(delta) < 0.2
