-- uses: repair_exchange_times, liquid_contracts, study_offsets
WITH series AS (
    SELECT r.file_date, r.symbol, r.ts, e.wmid
    FROM repair_exchange_times r
    JOIN enrich_futures e ON e.file_date = r.file_date AND e.seq = r.seq
    JOIN liquid_contracts c ON c.file_date = r.file_date AND c.symbol = r.symbol
    WHERE kept
), gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY file_date ORDER BY ts)) AS gap
    FROM (SELECT DISTINCT file_date, ts FROM series)
), timeline AS (
    SELECT file_date, ts,
           count(*) FILTER (gap > 1200000000) OVER (PARTITION BY file_date ORDER BY ts)::INT
           AS session
    FROM gaps
), prices AS (
    SELECT * FROM series JOIN timeline USING (file_date, ts) WHERE wmid IS NOT NULL
), cube_cells AS (
    SELECT file_date, session, ts, offset_ms, symbol, label, ts + to_milliseconds(offset_ms) AS due
    FROM timeline JOIN liquid_contracts USING (file_date), study_offsets
)
SELECT c.* EXCLUDE (due), p.wmid
FROM cube_cells c
ASOF LEFT JOIN prices p
  ON p.file_date = c.file_date AND p.session = c.session AND p.symbol = c.symbol AND p.ts <= c.due
