-- uses: feature_dataset
SELECT file_date, ts, product, split_part(name, '_', 1) AS side,
       split_part(name, '_', 2)::INT AS horizon_ms, move
FROM feature_dataset
UNPIVOT (move FOR name IN (COLUMNS('^(past|future)_')))
