-- uses: dated_dumps
WITH split AS (
    SELECT file_id, file_date, names, string_split(rtrim(line_text, ' '), ' ') AS fields,
           row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS seq
    FROM dump_lines JOIN dated_dumps USING (file_id)
    WHERE rtrim(line_text, ' ') <> ''
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS BIGINT) END
            FOR f IN fields] AS integers,
           [CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
            FOR f IN fields] AS decimals
    FROM split
), bound AS (
    SELECT file_id, file_date, seq, len(fields) > len(names) AS has_surplus,
           integers[list_position(names, 'local_time')] AS local_time_ns,
           integers[list_position(names, 'exchange_time')] AS exchange_ms,
           fields[list_position(names, 'symbol')] AS symbol,
           decimals[list_position(names, 'bp0')] AS bp0,
           integers[list_position(names, 'bz0')] AS bz0,
           decimals[list_position(names, 'ap0')] AS ap0,
           integers[list_position(names, 'az0')] AS az0,
           integers[list_position(names, 'volume')] AS volume,
           decimals[list_position(names, 'turnover')] AS turnover,
           decimals[list_position(names, 'last')] AS last,
           integers[list_position(names, 'lastsize')] AS lastsize
    FROM typed
)
SELECT file_id, file_date, seq, local_time_ns,
       to_timestamp(0) + to_microseconds(local_time_ns // 1000) AS local_time,
       to_timestamp(0) + to_microseconds(
           1000 * CASE WHEN exchange_ms BETWEEN 0 AND 9000000000000 THEN exchange_ms END
       ) AS exchange_time,
       symbol, bp0, bz0, ap0, az0, volume, turnover, last, lastsize,
       has_surplus OR coalesce(symbol, '') = '' OR coalesce(local_time_ns, -1) < 0 AS is_bad
FROM bound
