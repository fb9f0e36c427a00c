-- uses: implied_future_quotes
WITH days AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date DESC) <= ceil(count(*) OVER () / 4)
                      AS is_test
    FROM (SELECT DISTINCT file_date FROM option_ticks)
), signals AS (
    SELECT seq, file_date, symbol, und, is_test, local_time + INTERVAL 5 SECOND AS due,
           least(greatest((imp_fut_bp + imp_fut_ap) / 2 - und, -0.25), 0.25) * abs(delta) AS signal
    FROM implied_future_quotes
    JOIN modelled_options USING (file_date, seq, symbol)
    JOIN days USING (file_date)
    WHERE imp_fut_bp IS NOT NULL AND imp_fut_ap IS NOT NULL
), examples AS (
    SELECT s.*, q.und - s.und AS actual
    FROM signals s
    ASOF JOIN underlying_quotes q ON q.file_date = s.file_date AND q.local_time <= due
), fitted AS (
    SELECT regr_slope(actual, signal) AS slope, regr_intercept(actual, signal) AS intercept,
           count(DISTINCT signal) >= 2 AS is_defined
    FROM examples
    WHERE NOT is_test
)
SELECT seq, file_date, symbol, signal, actual,
       CASE WHEN is_defined THEN intercept + slope * signal END AS predicted
FROM examples, fitted
WHERE is_test
