-- uses: enrich_futures
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT seq, file_date, symbol, local_time, row_number() OVER contract AS place,
           ln(wmid / lag(wmid) OVER contract) AS log_return,
           greatest(epoch_us(local_time) - epoch_us(lag(local_time) OVER contract), 0) / 1e6 AS gap
    FROM enrich_futures
    WHERE wmid IS NOT NULL
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY seq)
), decayed AS (
    SELECT file_date, symbol, place, 0::DOUBLE AS variance FROM steps WHERE place = 1
    UNION ALL
    SELECT s.file_date, s.symbol, s.place,
           d.variance * pow(0.5, gap / 300) + log_return * log_return
    FROM decayed d
    JOIN steps s ON s.file_date = d.file_date AND s.symbol = d.symbol AND s.place = d.place + 1
)
SELECT seq, file_date, symbol, local_time, sqrt(variance) AS volatility
FROM steps JOIN decayed USING (file_date, symbol, place)
