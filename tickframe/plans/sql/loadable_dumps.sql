-- uses: capture_days, quarantine_bad_days
SELECT dataset, file_id, file_date,
       NOT EXISTS (FROM finished_days f WHERE f.dataset = c.dataset AND f.file_date = c.file_date)
       AS is_new
FROM capture_days c JOIN quarantine_bad_days USING (market, folder)
WHERE status = 'ok' AND NOT too_early AND NOT no_metadata
