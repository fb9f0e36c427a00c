-- uses: implied_future_quotes
WITH ticks AS (
    SELECT *, lead(seq) OVER (PARTITION BY file_date, symbol ORDER BY seq) AS replaced_at
    FROM implied_future_quotes JOIN solved_front USING (file_date, seq, symbol)
)
SELECT t.seq, t.file_date, t.local_time,
       max(q.imp_fut_bp) AS best_bid, min(q.imp_fut_ap) AS best_ask, t.und_bid, t.und_ask
FROM ticks t
JOIN ticks q
  ON q.file_date = t.file_date AND q.seq <= t.seq AND coalesce(t.seq < q.replaced_at, true)
 AND epoch_us(t.local_time) - epoch_us(q.local_time) < 60000000
GROUP BY ALL
