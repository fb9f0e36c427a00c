-- uses: leader_rolls
WITH spells AS (
    SELECT *, coalesce((SELECT product(coalesce(later.roll_ratio, 1)) FROM leader_rolls later
                        WHERE later.product = s.product AND later.spell_no > s.spell_no), 1)
              AS factor
    FROM leader_rolls s
)
SELECT seq, e.file_date, local_time, e.product, e.symbol, spell_no, wmid, factor,
       wmid * factor AS adjusted_wmid
FROM enrich_futures e
JOIN liquid_contracts c ON c.file_date = e.file_date AND c.symbol = e.symbol AND c.is_leader
JOIN spells s ON s.product = e.product AND e.file_date BETWEEN first_date AND last_date
WHERE wmid IS NOT NULL
