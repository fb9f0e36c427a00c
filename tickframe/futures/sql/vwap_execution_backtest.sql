-- uses: liquid_contracts, minute_bars
WITH leaders AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY file_date) AS day_no
    FROM liquid_contracts
    WHERE is_leader
), slots AS (
    SELECT product, day_no, (epoch_us(minute_start) // 1800000000 + 16) % 48 AS slot,
           sum(lots) AS lots, avg(minute_bars.close_wmid) AS price
    FROM leaders JOIN minute_bars USING (file_date, symbol)
    GROUP BY ALL
), shares AS (
    SELECT *, lots / sum(lots) OVER (PARTITION BY product, day_no) AS share FROM slots
), fills AS (
    SELECT today.product, today.day_no, sum(past.share) AS shares,
           sum(past.share * today.price) AS paid
    FROM shares today
    JOIN shares past
      ON past.product = today.product AND past.slot = today.slot
     AND today.day_no - past.day_no BETWEEN 1 AND 5
    WHERE today.price IS NOT NULL
    GROUP BY ALL
)
SELECT file_date, product, symbol, least(day_no - 1, 5)::INTEGER AS history_days,
       coalesce(shares, 0) / history_days AS filled_share, paid / nullif(shares, 0) AS fill_price,
       close_vwap AS market_vwap, 10000 * (fill_price / nullif(market_vwap, 0) - 1) AS slippage_bps
FROM leaders LEFT JOIN fills USING (product, day_no)
WHERE day_no > 1
