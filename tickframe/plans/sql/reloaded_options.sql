-- uses: loadable_dumps
SELECT * EXCLUDE (file_id, is_bad, local_time_ns, turnover)
FROM parsed_lines
WHERE file_id IN (SELECT file_id FROM loadable_dumps WHERE dataset = 'options')
UNION ALL BY NAME
SELECT * FROM option_ticks
WHERE file_date NOT IN (SELECT file_date FROM loadable_dumps WHERE dataset = 'options')
