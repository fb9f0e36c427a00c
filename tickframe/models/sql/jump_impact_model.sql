-- uses: event_returns
WITH pairs AS (
    SELECT left(trigger_symbol, 2) AS trigger_product,
           left(responder_symbol, 2) AS responder_product,
           trigger_symbol = responder_symbol AS same_contract, offset_ms,
           jump_ticks AS x, move_ticks AS y
    FROM event_returns
    WHERE offset_ms > 0 AND move_ticks IS NOT NULL
), fitted AS (
    SELECT *, sum(x * y) OVER pair / sum(x * x) OVER pair AS slope
    FROM pairs
    WINDOW pair AS (PARTITION BY trigger_product, responder_product, same_contract, offset_ms)
)
SELECT trigger_product, responder_product, same_contract, offset_ms, count(*) AS events,
       any_value(slope) AS beta, sqrt(avg(pow(y - slope * x, 2))) AS rmse
FROM fitted
GROUP BY ALL
