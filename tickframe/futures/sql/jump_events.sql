-- uses: price_jumps
SELECT seq, file_date, symbol, local_time, 'up' AS direction, up AS size
FROM price_jumps WHERE up IS NOT NULL
UNION ALL
SELECT seq, file_date, symbol, local_time, 'down', -down
FROM price_jumps WHERE down IS NOT NULL
