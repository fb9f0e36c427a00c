-- uses: enrich_futures, study_offsets
WITH clocked AS (
    SELECT seq, file_date, symbol, max(local_time) OVER contract AS clock,
           wmid / first(wmid) OVER contract AS level
    FROM enrich_futures
    WHERE wmid IS NOT NULL
    WINDOW contract AS (PARTITION BY file_date, symbol ORDER BY seq)
), instants AS (
    SELECT file_date, symbol, clock, arg_max(level, seq) AS level FROM clocked GROUP BY ALL
), moves AS (
    SELECT t.*, p.level - t.level AS move
    FROM (SELECT *, clock + to_milliseconds(offset_ms) AS due FROM clocked, study_offsets
          WHERE offset_ms < 0) t
    ASOF LEFT JOIN instants p
      ON p.file_date = t.file_date AND p.symbol = t.symbol AND p.clock <= t.due
)
SELECT seq, file_date, symbol, clock, level,
       max(move) FILTER (offset_ms = -300000) AS past_300000,
       max(move) FILTER (offset_ms = -60000) AS past_60000,
       max(move) FILTER (offset_ms = -30000) AS past_30000,
       max(move) FILTER (offset_ms = -10000) AS past_10000,
       max(move) FILTER (offset_ms = -5000) AS past_5000,
       max(move) FILTER (offset_ms = -1000) AS past_1000
FROM moves
GROUP BY ALL
