-- uses: quoted_options
-- Bisection on (0, 10]: a root above 5 means that the quote is too dear.
WITH RECURSIVE quotes AS MATERIALIZED (
    SELECT *, CASE WHEN instrument_class = 'KOSPI_CALL' THEN 1 ELSE -1 END AS cp,
           CASE WHEN bp0 > 0 AND ap0 > 0 THEN (bp0 + ap0) / 2 END AS mid
    FROM quoted_options
), search AS (
    SELECT file_date, seq, cp, und, strike, years_left, mid, 0 AS step, 5::DOUBLE AS vol
    FROM quotes
    WHERE und IS NOT NULL AND mid - greatest(cp * (und - strike), 0) > 1e-6
    UNION ALL
    SELECT file_date, seq, cp, und, strike, years_left, mid, step + 1,
           vol + pow(0.5, step) * 2.5 * CASE
               WHEN cp * (und * normal_cdf(d1) - strike * normal_cdf(d2)) < mid THEN 1 ELSE -1 END
    FROM (SELECT *, vol * sqrt(years_left) AS deviation,
                 cp * (ln(und / strike) / deviation + deviation / 2) AS d1,
                 d1 - cp * deviation AS d2
          FROM search WHERE step < 44)
)
SELECT quotes.*, roots.vol AS raw_vol
FROM quotes
LEFT JOIN (SELECT file_date, seq, vol FROM search WHERE step = 44 AND vol <= 5) roots
USING (file_date, seq)
