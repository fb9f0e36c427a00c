-- uses: inferred_trades
WITH placed AS (
    SELECT *, sum(lots) OVER (PARTITION BY file_date, symbol ORDER BY seq) AS so_far,
           (sum(lots) OVER (PARTITION BY file_date, symbol) + 49) // 50 AS bar_lots
    FROM inferred_trades
), parts AS (
    SELECT *, least(so_far, (bar + 1) * bar_lots) - greatest(so_far - lots, bar * bar_lots) AS part
    FROM placed, range(50) AS numbers(bar)
), bars AS (
    SELECT file_date, symbol, bar, min(local_time) AS first_time, max(local_time) AS last_time,
           count(*) AS trades, sum(part)::BIGINT AS lots,
           sum(if(side = 'buy', part, 0))::BIGINT AS buy_lots,
           sum(if(side = 'sell', part, 0))::BIGINT AS sell_lots,
           sum(part * price) / sum(part) AS vwap
    FROM parts
    WHERE part > 0
    GROUP BY file_date, symbol, bar
)
SELECT *, sum(abs(buy_lots - sell_lots)) OVER recent / sum(lots) OVER recent AS toxicity
FROM bars
WINDOW recent AS (PARTITION BY file_date, symbol ORDER BY bar ROWS 9 PRECEDING)
