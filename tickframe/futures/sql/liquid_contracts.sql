-- uses: rank_contracts, enrich_futures
WITH closes AS (
    SELECT file_date, symbol,
           arg_max(vwap, seq) FILTER (vwap IS NOT NULL) AS close_vwap,
           arg_max(wmid, seq) FILTER (wmid IS NOT NULL) AS close_wmid
    FROM enrich_futures SEMI JOIN dedup_ticks USING (file_date, seq)
    GROUP BY ALL
)
SELECT c.file_date, c.product, c.symbol,
       c.symbol || CASE WHEN c.volume_rank = 1 THEN '' ELSE '$' END AS label,
       c.volume_rank = 1 AS is_leader, c.daily_volume, close_vwap, close_wmid
FROM rank_contracts c
JOIN rank_contracts top
  ON top.file_date = c.file_date AND top.product = c.product AND top.volume_rank = 1
JOIN closes ON closes.file_date = c.file_date AND closes.symbol = c.symbol
WHERE top.daily_volume >= 10000 AND c.volume_rank <= 2 AND 10 * c.daily_volume > top.daily_volume
