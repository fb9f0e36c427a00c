-- uses: splined_vols
WITH shapes AS (
    SELECT file_date, snapshot, max(vol) FILTER (point_no = 10) AS low,
           max(vol) FILTER (point_no = 20) AS middle, max(vol) FILTER (point_no = 30) AS high
    FROM splined_vols
    GROUP BY ALL
), closes AS (
    SELECT file_date, date_trunc('minute', local_time) AS snapshot,
           arg_max(und, local_time) AS price
    FROM underlying_quotes
    GROUP BY ALL
), realized AS (
    SELECT file_date, sqrt(252 * sum(log_return * log_return)) AS realized_vol
    FROM (SELECT *, ln(price / lag(price) OVER (PARTITION BY file_date ORDER BY snapshot))
                    AS log_return FROM closes)
    GROUP BY ALL
)
SELECT file_date, count(*) AS smiles, arg_min(middle, snapshot) AS open_vol,
       arg_max(middle, snapshot) AS close_vol, avg(middle) AS mean_vol,
       avg(low - high) AS mean_skew, avg(low + high - 2 * middle) AS mean_curvature, realized_vol
FROM shapes LEFT JOIN realized USING (file_date)
GROUP BY ALL
