-- uses: live_options
SELECT * FROM live_options QUALIFY expiry = min(expiry) OVER (PARTITION BY file_date)
