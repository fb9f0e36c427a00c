WITH quoted AS (
    SELECT product, symbol, isodow(file_date)::INTEGER AS weekday,
           ((epoch_us(local_time) // 3600000000 + 8) % 24)::INTEGER AS hour,
           floor((ap0 - bp0) / tick_size + 0.5)::BIGINT AS spread
    FROM futures_ticks JOIN contract_specs ON product = left(symbol, 2)
    WHERE bp0 > 0 AND ap0 >= bp0
), cells AS (
    SELECT CASE grouping(product, symbol) WHEN 0 THEN 'contract' WHEN 1 THEN 'product'
                ELSE 'market' END AS scope,
           coalesce(symbol, product, 'all') AS name, weekday, hour, count(*) AS quotes,
           avg(spread) AS mean_spread, list_sort(list(spread)) AS spreads
    FROM quoted
    GROUP BY ROLLUP (product, symbol), CUBE (weekday, hour)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (spreads), spreads[(50 * quotes + 99) // 100] AS p50,
       spreads[(90 * quotes + 99) // 100] AS p90, spreads[(99 * quotes + 99) // 100] AS p99,
       spreads[quotes] AS widest
FROM cells
