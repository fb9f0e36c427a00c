-- uses: implieds_wide
WITH relative AS (
    SELECT w.*, und_bid, und_ask, und,
           [bid - und FOR bid IN implied_bids] AS relative_bids,
           [ask - und FOR ask IN implied_asks] AS relative_asks,
           [(implied_bids[i] + implied_asks[i]) / 2 - und
            FOR i IN range(1, len(symbols) + 1)] AS mids
    FROM implieds_wide w JOIN solved_front USING (file_date, seq)
)
SELECT seq, file_date, local_time, und_bid, und_ask, und, symbols, relative_bids, relative_asks,
       list_max(relative_bids) AS best_bid, list_min(relative_asks) AS best_ask,
       len([bid FOR bid IN implied_bids IF bid > und_ask]) AS bids_through,
       len([ask FOR ask IN implied_asks IF ask < und_bid]) AS asks_through,
       list_avg(mids) AS mean_mid, list_stddev_pop(mids) AS mid_dispersion
FROM relative
