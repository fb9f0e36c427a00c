-- uses: front_month_options
WITH kept AS (
    SELECT file_date, date_trunc('minute', local_time) AS snapshot, instrument_class, strike,
           last(bp0 ORDER BY local_time, seq) AS bid, last(ap0 ORDER BY local_time, seq) AS ask
    FROM front_month_options
    WHERE bp0 > 0 AND ap0 > 0
    GROUP BY ALL
), wings AS (
    SELECT *, lag(strike) OVER ladder AS lower_strike, lead(strike) OVER ladder AS upper_strike,
           lag(ask) OVER ladder AS lower_ask, lead(ask) OVER ladder AS upper_ask
    FROM kept
    WINDOW ladder AS (PARTITION BY file_date, snapshot, instrument_class ORDER BY strike)
)
SELECT file_date, snapshot, instrument_class, strike, lower_strike, upper_strike,
       ((upper_strike - strike) * lower_ask + (strike - lower_strike) * upper_ask)
       / (upper_strike - lower_strike) - bid AS fly_cost,
       fly_cost < -1e-6 AS violation
FROM wings
WHERE lower_strike IS NOT NULL AND upper_strike IS NOT NULL
