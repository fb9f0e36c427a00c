-- uses: modelled_options
SELECT seq, file_date, symbol, smile_vol, theo_bid, theo_ask FROM modelled_options
