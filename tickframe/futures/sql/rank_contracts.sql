-- uses: dedup_ticks
WITH peaks AS (
    SELECT file_date, left(symbol, 2) AS product, symbol, volume AS daily_volume, seq AS reached_seq
    FROM dedup_ticks
    WHERE volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_date, symbol ORDER BY volume DESC, seq) = 1
)
SELECT *,
       row_number() OVER (rivals ORDER BY daily_volume DESC, reached_seq)::INT AS volume_rank,
       daily_volume / nullif(sum(daily_volume) OVER rivals, 0) AS volume_share
FROM peaks
WINDOW rivals AS (PARTITION BY file_date, product)
