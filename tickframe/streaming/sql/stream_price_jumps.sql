-- uses: price_jumps
SELECT * FROM price_jumps j
WHERE seq >= (SELECT min(seq) FROM futures_ticks t
              WHERE t.file_date = j.file_date AND t.symbol = j.symbol AND t.volume > 50000)
