-- uses: enrich_futures
SELECT e.file_date, e.symbol, date_trunc('minute', e.local_time) AS minute_start, count(*) AS ticks,
       first(wmid ORDER BY e.local_time, e.seq) FILTER (wmid IS NOT NULL) AS open_wmid,
       max(wmid) AS high_wmid, min(wmid) AS low_wmid,
       last(wmid ORDER BY e.local_time, e.seq) FILTER (wmid IS NOT NULL) AS close_wmid,
       max(volume) AS top_volume
FROM enrich_futures e JOIN futures_ticks t ON t.file_date = e.file_date AND t.seq = e.seq
GROUP BY ALL
