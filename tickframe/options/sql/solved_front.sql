-- uses: solved_options, front_month_options
SELECT *, date_trunc('minute', local_time) AS snapshot,
       (cp = 1) = (strike >= und OR abs(strike - und) < 1e-9) AS out_of_the_money
FROM solved_options SEMI JOIN front_month_options USING (file_date, seq)
