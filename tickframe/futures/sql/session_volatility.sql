-- uses: session_panels
WITH steps AS (
    SELECT *, ln(p_0 / lag(p_0) OVER series) AS log_return, max(p_0) OVER series AS peak
    FROM session_panels
    WHERE p_0 IS NOT NULL
    WINDOW series AS (PARTITION BY file_date, session, symbol ORDER BY ts)
)
SELECT file_date, session, symbol, is_leader,
       arg_min(p_0, ts) AS open_wmid, max(p_0) AS high_wmid,
       min(p_0) AS low_wmid, arg_max(p_0, ts) AS close_wmid,
       sqrt(coalesce(sum(log_return * log_return), 0)) AS realized_vol,
       max(1 - p_0 / peak) AS max_drawdown
FROM steps
GROUP BY ALL
