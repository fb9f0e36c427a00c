-- uses: barrier_labels
WITH paths AS (
    SELECT *, epoch_us(local_time) AS path_start, path_start + held_us AS path_end,
           path_start // 1800000000 AS half_hour, (half_hour % 5)::INTEGER AS fold
    FROM barrier_labels
    WHERE label IS NOT NULL
), tested AS (
    SELECT fold, min(path_start) AS test_start, max(path_end) + 300000000 AS embargo_end
    FROM paths
    GROUP BY half_hour, fold
)
SELECT seq, file_date, symbol, local_time, label, held_us, p.fold,
       list_sort(list_distinct(list(nullif(t.fold, p.fold)))) AS purged_from
FROM paths p
JOIN tested t ON test_start <= path_end AND path_start <= embargo_end
GROUP BY ALL
