-- uses: loadable_dumps
SELECT * EXCLUDE (file_id, is_bad)
FROM parsed_lines
WHERE file_id IN (SELECT file_id FROM loadable_dumps WHERE dataset = 'futures' AND is_new)
