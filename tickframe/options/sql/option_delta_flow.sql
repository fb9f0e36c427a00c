-- uses: signed_trades
SELECT file_date, snapshot AS minute_start, count(*) AS trades, sum(lastsize)::BIGINT AS lots,
       sum(aggressor * lastsize * coalesce(delta, 0)) AS net_delta,
       sum(aggressor * lastsize * coalesce(vega, 0)) AS net_vega
FROM signed_trades
GROUP BY ALL
