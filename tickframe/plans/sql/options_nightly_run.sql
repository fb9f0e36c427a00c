-- uses: ingest_options as option_ticks, price_band_dataset, strike_ladder
SELECT file_date,
       (SELECT count(*) FROM ingest_options t WHERE t.file_date = d.file_date) AS ticks,
       (SELECT count(*) FROM enrich_options t WHERE t.file_date = d.file_date) AS front_ticks,
       (SELECT count(*) FROM strike_ladder t WHERE t.file_date = d.file_date) AS strikes,
       (SELECT count(*) FROM vol_grid t WHERE t.file_date = d.file_date) AS grid_rows,
       (SELECT count(DISTINCT snapshot) FROM splined_vols t WHERE t.file_date = d.file_date)
       AS smiles,
       (SELECT count(*) FROM price_band_dataset t WHERE t.file_date = d.file_date) AS band_ticks,
       (SELECT avg(raw_vol) FROM enrich_options t WHERE t.file_date = d.file_date) AS mean_raw_vol
FROM loadable_dumps d
WHERE dataset = 'options' AND is_new
