-- uses: backfill_actions, reload_futures_days as futures_ticks, feature_dataset, jump_report
SELECT file_date, action,
       (SELECT count(*) FROM futures_ticks t WHERE t.file_date = d.file_date) AS ticks,
       (SELECT count(DISTINCT session) FROM session_panels t WHERE t.file_date = d.file_date)
       AS sessions,
       (SELECT count(*) FROM session_panels t WHERE t.file_date = d.file_date) AS panel_rows,
       (SELECT count(DISTINCT ts) FROM feature_dataset t WHERE t.file_date = d.file_date)
       AS feature_times,
       (SELECT count(*) FROM price_jumps t WHERE t.file_date = d.file_date) AS jumps,
       (SELECT count(*) FROM jump_report t WHERE t.file_date = d.file_date) AS responses,
       (SELECT coalesce(sum(abs(future_60000)), 0) FROM feature_dataset t
        WHERE t.file_date = d.file_date) AS abs_future_sum,
       (SELECT coalesce(sum(abs(move_ticks)), 0) FROM jump_report t
        WHERE t.file_date = d.file_date) AS abs_move_sum
FROM backfill_actions d
WHERE dataset = 'futures'
