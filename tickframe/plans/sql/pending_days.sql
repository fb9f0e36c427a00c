-- uses: capture_days
WITH offered AS (
    SELECT dataset, file_date, too_early, no_metadata FROM capture_days
    UNION SELECT 'jump_report', file_date, false, false FROM futures_ticks
    UNION SELECT 'option_analytics', file_date, false, false FROM option_ticks
)
SELECT dataset, file_date,
       CASE WHEN too_early THEN 'too_early'
            WHEN EXISTS (FROM finished_days f
                         WHERE f.dataset = o.dataset AND f.file_date = o.file_date) THEN 'finished'
            WHEN no_metadata THEN 'no_metadata' ELSE 'pending' END AS status
FROM offered o
