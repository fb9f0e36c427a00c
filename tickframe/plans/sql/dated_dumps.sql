SELECT *, string_split(rtrim(header_line, ' '), ' ') AS names,
       CASE WHEN regexp_full_match(folder, '[0-9]{8}')
            THEN try_strptime(folder, '%Y%m%d')::DATE END AS file_date
FROM dump_files
