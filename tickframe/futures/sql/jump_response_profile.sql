-- uses: event_returns
SELECT left(trigger_symbol, 2) AS trigger_product, left(responder_symbol, 2) AS responder_product,
       trigger_symbol = responder_symbol AS same_contract, direction, offset_ms,
       count(move_ticks) AS responses, avg(move_ticks) AS mean_ticks,
       median(move_ticks) AS median_ticks, stddev_samp(move_ticks) AS stddev_ticks
FROM event_returns
GROUP BY ALL
