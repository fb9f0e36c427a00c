-- uses: parsed_lines
WITH counted AS (
    SELECT market, folder, header_line IS NULL AS is_missing,
           list_has_all(names, ['local_time', 'exchange_time', 'symbol']) AS readable,
           count(seq) AS line_count, count(*) FILTER (is_bad) AS bad,
           min(seq) FILTER (is_bad) AS first_bad
    FROM dated_dumps LEFT JOIN parsed_lines USING (file_id)
    GROUP BY ALL
)
SELECT market, folder,
       CASE WHEN is_missing THEN 'missing' WHEN NOT readable THEN 'bad_header'
            WHEN bad > 0 THEN 'bad_lines' ELSE 'ok' END AS status,
       line_count, CASE WHEN readable THEN bad END AS bad_line_count,
       CASE WHEN readable THEN first_bad END AS first_bad_line
FROM counted
