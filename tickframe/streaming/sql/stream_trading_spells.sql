WITH gaps AS (
    SELECT *, epoch_us(local_time) - epoch_us(lag(local_time) OVER contract) AS gap
    FROM futures_ticks
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY local_time, seq)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1200000000) OVER contract AS spell
    FROM gaps
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY local_time, seq)
), spells AS (
    SELECT file_date, symbol, spell, min(local_time) AS started_at, max(local_time) AS last_time
    FROM numbered
    GROUP BY ALL
)
SELECT file_date, symbol, started_at,
       CASE WHEN spell < max(spell) OVER (PARTITION BY file_date, symbol)
              OR (SELECT epoch_us(max(local_time)) FROM futures_ticks) // 1000
                 > epoch_us(last_time) // 1000 + 1200000
       THEN last_time END AS stopped_at
FROM spells
