-- uses: enrich_futures, dedup_ticks
SELECT * EXCLUDE (multiplier, tick_size)
FROM enrich_futures SEMI JOIN dedup_ticks USING (file_date, seq)
