-- uses: quote_steps
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT contiguous) OVER (PARTITION BY file_date, symbol ORDER BY seq)
              AS run_no
    FROM quote_steps
), runs AS (
    SELECT file_date, symbol, run_no, min(seq) AS first_seq, max(seq) AS last_seq,
           arg_min(local_time, seq) AS first_time, arg_max(local_time, seq) AS last_time,
           count(*) AS quotes
    FROM numbered
    GROUP BY ALL
)
SELECT *, epoch_us(first_time) - epoch_us(lag(last_time) OVER contract) AS gap_before_us
FROM runs
WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY run_no)
