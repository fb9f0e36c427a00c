-- uses: signed_trades, underlying_quotes
WITH horizons AS (
    SELECT *, local_time + to_milliseconds(offset_ms) AS horizon
    FROM signed_trades, (VALUES (5000), (10000), (30000), (60000), (300000)) offsets(offset_ms)
    WHERE aggressor <> 0
), mids AS (
    SELECT file_date, symbol, local_time, arg_max((bp0 + ap0) / 2, seq) AS mid
    FROM option_ticks
    WHERE bp0 > 0 AND ap0 > 0
    GROUP BY ALL
)
SELECT t.seq, t.file_date, t.symbol, offset_ms, aggressor AS sign, last AS price, lastsize AS lots,
       aggressor * (last - m.mid) AS markout,
       markout + aggressor * delta * (u.und - t.und) AS hedged_markout
FROM horizons t
ASOF LEFT JOIN mids m
  ON m.file_date = t.file_date AND m.symbol = t.symbol AND m.local_time <= horizon
ASOF LEFT JOIN underlying_quotes u ON u.file_date = t.file_date AND u.local_time <= horizon
