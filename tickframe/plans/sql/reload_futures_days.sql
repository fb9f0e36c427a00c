-- uses: loadable_dumps
SELECT * EXCLUDE (file_id, is_bad, local_time_ns), 'dump' AS origin
FROM parsed_lines
WHERE file_id IN (SELECT file_id FROM loadable_dumps WHERE dataset = 'futures')
UNION ALL BY NAME
SELECT *, 'store' AS origin
FROM futures_ticks
WHERE file_date NOT IN (SELECT file_date FROM loadable_dumps WHERE dataset = 'futures')
