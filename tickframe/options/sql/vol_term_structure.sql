-- uses: solved_options
SELECT file_date, expiry, (expiry - file_date)::INT AS days_left, count(*) AS quotes,
       median(raw_vol) AS median_vol
FROM solved_options
WHERE raw_vol IS NOT NULL AND abs(ln(strike / und)) <= 0.02
GROUP BY ALL
