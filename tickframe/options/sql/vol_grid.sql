-- uses: solved_front
WITH closes AS (
    SELECT file_date, snapshot, last(und ORDER BY local_time, seq) AS snapshot_und
    FROM solved_front
    GROUP BY ALL
)
SELECT file_date, snapshot, strike, seq, instrument_class, mid, raw_vol, snapshot_und,
       ln(strike / snapshot_und) AS moneyness
FROM solved_front JOIN closes USING (file_date, snapshot)
WHERE raw_vol IS NOT NULL AND out_of_the_money
QUALIFY row_number() OVER (PARTITION BY file_date, snapshot, strike
                           ORDER BY local_time DESC, seq DESC) = 1
