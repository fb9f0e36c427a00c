-- uses: options_on_nearest_future as quoted_options, solved_options
SELECT seq, file_date, symbol, und, raw_vol FROM solved_options
