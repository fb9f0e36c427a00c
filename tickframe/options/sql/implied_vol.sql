-- uses: solved_front
SELECT seq, file_date, symbol, mid, und, raw_vol FROM solved_front
