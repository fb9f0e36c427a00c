-- uses: long_moves
SELECT s.product AS signal_product, t.product AS target_product,
       s.horizon_ms AS past_ms, t.horizon_ms AS future_ms, count(*) AS moments,
       CASE WHEN stddev_samp(s.move) >= 1e-12 AND stddev_samp(t.move) >= 1e-12
            THEN corr(s.move, t.move) END AS correlation
FROM long_moves s JOIN long_moves t USING (file_date, ts)
WHERE s.side = 'past' AND t.side = 'future'
GROUP BY 1, 2, 3, 4
