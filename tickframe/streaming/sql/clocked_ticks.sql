SELECT *, max(local_time) OVER (PARTITION BY file_date ORDER BY seq) AS clock FROM futures_ticks
