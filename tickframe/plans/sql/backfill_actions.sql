-- uses: loadable_dumps
WITH stored AS (
    SELECT 'futures' AS dataset, file_date FROM futures_ticks
    UNION SELECT 'options', file_date FROM option_ticks
)
SELECT dataset, file_date,
       CASE WHEN s.file_date = d.file_date THEN 'replaced'
            WHEN s.file_date IS NULL THEN 'added'
            WHEN s.file_date = min(s.file_date) OVER (PARTITION BY dataset) THEN 'redone'
            ELSE 'kept' END AS action
FROM stored s FULL JOIN loadable_dumps d USING (dataset, file_date)
