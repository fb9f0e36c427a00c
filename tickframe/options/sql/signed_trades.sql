-- uses: modelled_options
SELECT *, CASE WHEN bp0 > 0 AND ap0 > 0 AND last >= ap0 THEN 1
               WHEN bp0 > 0 AND ap0 > 0 AND last <= bp0 THEN -1 ELSE 0 END AS aggressor
FROM modelled_options
WHERE last > 0 AND lastsize > 0
QUALIFY seq = min(seq) OVER (PARTITION BY file_date, symbol, exchange_time, volume, last, lastsize)
