-- uses: live_options, underlying_quotes
SELECT o.*, und_bid, und_ask, und
FROM live_options o
ASOF LEFT JOIN underlying_quotes q ON q.file_date = o.file_date AND q.local_time <= o.local_time
