-- uses: liquid_contracts
WITH prices AS (
    SELECT file_date, product, epoch_us(local_time) AS stop, arg_max(wmid, seq) AS wmid
    FROM enrich_futures SEMI JOIN (FROM liquid_contracts WHERE is_leader) USING (file_date, symbol)
    WHERE wmid IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT file_date, product, lag(stop) OVER series AS start, stop,
           ln(wmid / lag(wmid) OVER series) AS change
    FROM prices
    WINDOW series AS (PARTITION BY file_date, product ORDER BY stop)
    QUALIFY stop - start <= 1200000000
), sums AS (
    SELECT a.file_date, a.product AS product_a, b.product AS product_b,
           count(*) FILTER (a.start < b.stop AND b.start < a.stop) AS pairs,
           coalesce(sum(a.change * b.change) FILTER (a.start < b.stop AND b.start < a.stop), 0)
           AS covariance
    FROM changes a JOIN changes b ON a.file_date = b.file_date AND a.product <= b.product
    GROUP BY ALL
)
SELECT s.*, CASE WHEN least(a.covariance, b.covariance) >= 1e-18
                 THEN s.covariance / sqrt(a.covariance * b.covariance) END AS correlation
FROM sums s
JOIN sums a ON a.file_date = s.file_date AND a.product_a = s.product_a AND a.product_b = s.product_a
JOIN sums b ON b.file_date = s.file_date AND b.product_a = s.product_b AND b.product_b = s.product_b
