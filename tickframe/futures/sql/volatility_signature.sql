-- uses: enrich_futures
WITH priced AS (
    SELECT *, row_number() OVER (PARTITION BY file_date, symbol ORDER BY local_time, seq) AS place
    FROM enrich_futures
    WHERE wmid IS NOT NULL
), subsampled AS (
    SELECT file_date, symbol, lag_ticks, 10000 * ln(wmid / lag(wmid) OVER grid) AS change
    FROM priced, unnest([1, 2, 5, 10, 20, 50]) AS lags(lag_ticks)
    WINDOW grid AS (PARTITION BY file_date, symbol, lag_ticks, place % lag_ticks ORDER BY place)
), scales AS (
    SELECT file_date, symbol, lag_ticks, count(*) AS "returns",
           sum(change * change) / lag_ticks AS variance
    FROM subsampled
    WHERE change IS NOT NULL
    GROUP BY file_date, symbol, lag_ticks
)
SELECT slow.*,
       (slow.variance * fast.returns - fast.variance * slow.returns / slow.lag_ticks)
       / nullif(fast.returns - slow.returns / slow.lag_ticks, 0) AS two_scale_variance
FROM scales slow
JOIN scales fast
  ON fast.file_date = slow.file_date AND fast.symbol = slow.symbol AND fast.lag_ticks = 1
