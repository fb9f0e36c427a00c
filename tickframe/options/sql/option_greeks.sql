-- uses: modelled_options
SELECT seq, file_date, symbol, delta, vega FROM modelled_options
