-- uses: reload_futures_days
WITH versions AS (
    SELECT *, false AS is_new FROM futures_ticks
    UNION ALL BY NAME
    SELECT * EXCLUDE (origin), true AS is_new FROM reload_futures_days
), copies AS (
    SELECT *,
           dense_rank() OVER (ORDER BY file_date, exchange_time, symbol, turnover) AS message,
           dense_rank() OVER (ORDER BY file_date, exchange_time, symbol, turnover, local_time,
                                       bp0, bz0, ap0, az0, volume, last, lastsize) AS content
    FROM versions
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY content, is_new ORDER BY seq) AS copy_no FROM copies
), matched AS (
    SELECT *, count(*) OVER (PARTITION BY content, copy_no) = 2 AS is_same FROM numbered
), slotted AS (
    SELECT *, CASE WHEN is_same THEN [0, content, copy_no] ELSE [
        1, message, row_number() OVER (PARTITION BY message, is_same, is_new ORDER BY seq)
    ] END AS pair
    FROM matched
)
SELECT coalesce(o.file_date, n.file_date) AS file_date,
       CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed'
            WHEN o.is_same THEN 'unchanged' ELSE 'revised' END AS change,
       coalesce(o.seq, n.seq) AS seq, n.seq AS new_seq, coalesce(o.symbol, n.symbol) AS symbol,
       [name FOR name IN [
           CASE WHEN o.ap0 IS DISTINCT FROM n.ap0 THEN 'ap0' END,
           CASE WHEN o.az0 IS DISTINCT FROM n.az0 THEN 'az0' END,
           CASE WHEN o.bp0 IS DISTINCT FROM n.bp0 THEN 'bp0' END,
           CASE WHEN o.bz0 IS DISTINCT FROM n.bz0 THEN 'bz0' END,
           CASE WHEN o.last IS DISTINCT FROM n.last THEN 'last' END,
           CASE WHEN o.lastsize IS DISTINCT FROM n.lastsize THEN 'lastsize' END,
           CASE WHEN o.local_time IS DISTINCT FROM n.local_time THEN 'local_time' END,
           CASE WHEN o.volume IS DISTINCT FROM n.volume THEN 'volume' END
       ] IF name IS NOT NULL AND o.seq IS NOT NULL AND n.seq IS NOT NULL] AS changed_columns
FROM (FROM slotted WHERE NOT is_new) o
FULL JOIN (FROM slotted WHERE is_new) n ON o.pair = n.pair
