-- uses: session_panels
SELECT file_date, session, trade_date, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT ts) AS time_points, count(DISTINCT symbol) AS contracts,
       count(DISTINCT symbol) FILTER (p_0 IS NOT NULL) AS priced_contracts,
       session <= 2 AS in_features
FROM session_panels
GROUP BY ALL
