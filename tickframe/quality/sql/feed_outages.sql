-- uses: quote_gaps
WITH edges AS (
    SELECT file_date, gap_start AS edge FROM quote_gaps
    UNION
    SELECT file_date, gap_end FROM quote_gaps
), depths AS (
    SELECT *,
           (SELECT count(*) FROM quote_gaps g
            WHERE g.file_date = e.file_date AND gap_start <= edge AND edge < gap_end) AS silent,
           (SELECT count(*) FROM active_symbols a WHERE a.file_date = e.file_date)
           AS active_contracts
    FROM edges e
), pieces AS (
    SELECT *, lead(edge) OVER along AS next_edge,
           count(*) FILTER (2 * silent <= active_contracts) OVER along AS calm_edges
    FROM depths
    WINDOW along AS (PARTITION BY file_date ORDER BY edge)
), outages AS (
    SELECT file_date, min(edge) AS start_time, max(next_edge) AS end_time, active_contracts,
           max(silent) AS most_silent
    FROM pieces
    WHERE 2 * silent > active_contracts
    GROUP BY file_date, active_contracts, calm_edges
)
SELECT o.*, count(symbol) AS ticks, count(DISTINCT symbol) AS symbols
FROM outages o
LEFT JOIN futures_ticks t
  ON t.file_date = o.file_date AND start_time < local_time AND local_time < end_time
GROUP BY ALL
