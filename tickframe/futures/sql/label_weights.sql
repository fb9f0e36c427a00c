-- uses: enrich_futures, barrier_labels
WITH steps AS (
    SELECT file_date, symbol, seq, row_number() OVER contract AS place,
           (wmid - lag(wmid) OVER contract) / tick_size AS step_ticks
    FROM enrich_futures
    WHERE wmid IS NOT NULL
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY local_time, seq)
), spans AS MATERIALIZED (
    SELECT l.*, opened.place AS first_place, closed.place AS last_place
    FROM barrier_labels l
    JOIN steps opened ON opened.file_date = l.file_date AND opened.seq = l.seq
    JOIN steps closed ON closed.file_date = l.file_date AND closed.seq = l.exit_seq
), held AS (
    SELECT l.*, s.step_ticks, count(*) OVER (PARTITION BY s.file_date, s.seq) AS open_labels
    FROM spans l
    JOIN steps s
      ON s.file_date = l.file_date AND s.symbol = l.symbol
     AND s.place > l.first_place AND s.place <= l.last_place
)
SELECT seq, file_date, symbol, local_time, label, count(*) AS path_ticks,
       avg(1 / open_labels) AS uniqueness, sum(step_ticks / open_labels) AS own_move_ticks
FROM held
GROUP BY ALL
