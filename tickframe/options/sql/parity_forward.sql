-- uses: quoted_options, front_month_options
WITH pairs AS (
    SELECT file_date, date_trunc('minute', local_time) AS snapshot, strike,
           last((bp0 + ap0) / 2 ORDER BY local_time, seq)
           FILTER (instrument_class = 'KOSPI_CALL') AS call_mid,
           last((bp0 + ap0) / 2 ORDER BY local_time, seq)
           FILTER (instrument_class = 'KOSPI_PUT') AS put_mid,
           last(und ORDER BY local_time, seq) AS und
    FROM quoted_options SEMI JOIN front_month_options USING (file_date, seq)
    WHERE bp0 > 0 AND ap0 > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (und), strike + call_mid - put_mid AS forward_price, und,
       forward_price - und AS basis
FROM pairs
WHERE call_mid IS NOT NULL AND put_mid IS NOT NULL
