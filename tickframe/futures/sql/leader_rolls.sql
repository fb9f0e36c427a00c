-- uses: liquid_contracts
WITH days AS (
    SELECT *, symbol IS DISTINCT FROM lag(symbol) OVER (PARTITION BY product ORDER BY file_date)
              AS is_new
    FROM liquid_contracts
    WHERE is_leader
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY product ORDER BY file_date)::INT
              AS spell_no
    FROM days
), spells AS (
    SELECT product, spell_no, symbol, min(file_date) AS first_date, max(file_date) AS last_date,
           count(*) AS day_count,
           lag(symbol) OVER (PARTITION BY product ORDER BY spell_no) AS previous_symbol
    FROM numbered
    GROUP BY product, spell_no, symbol
), openings AS (
    SELECT file_date, symbol, arg_min(wmid, seq) AS price
    FROM enrich_futures
    WHERE wmid IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, incoming.price / outgoing.price AS roll_ratio
FROM spells s
LEFT JOIN openings incoming ON incoming.file_date = first_date AND incoming.symbol = s.symbol
LEFT JOIN openings outgoing ON outgoing.file_date = first_date AND outgoing.symbol = previous_symbol
