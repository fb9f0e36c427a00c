-- uses: quote_gaps
SELECT a.file_date, a.symbol AS symbol_a, b.symbol AS symbol_b,
       a.gap_start AS start_a, a.gap_end AS end_a, b.gap_start AS start_b, b.gap_end AS end_b,
       epoch_us(least(a.gap_end, b.gap_end)) - epoch_us(greatest(a.gap_start, b.gap_start))
       AS overlap_us
FROM quote_gaps a
JOIN quote_gaps b
  ON a.file_date = b.file_date AND a.symbol < b.symbol
 AND a.gap_start < b.gap_end AND b.gap_start < a.gap_end
