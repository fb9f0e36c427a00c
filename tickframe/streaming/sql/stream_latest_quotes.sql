-- uses: both_markets
SELECT market, symbol, seq, file_date, local_time, bp0, bz0, ap0, az0,
       count(*) OVER instrument AS quotes
FROM both_markets
WHERE bp0 > 0 AND ap0 > 0
WINDOW instrument AS (PARTITION BY market, symbol)
QUALIFY row_number() OVER (instrument ORDER BY local_time DESC, seq DESC) = 1
