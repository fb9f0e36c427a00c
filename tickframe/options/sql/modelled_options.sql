-- uses: splined_vols
WITH smiles AS (
    SELECT file_date, snapshot, list(vol ORDER BY point_no) AS vols FROM splined_vols GROUP BY ALL
), located AS (
    SELECT t.*, vols,
           CASE WHEN und IS NOT NULL
                THEN (least(greatest(ln(strike / und), -0.1), 0.1) + 0.1) / 0.005 END AS place
    FROM solved_front t
    ASOF LEFT JOIN smiles s ON s.file_date = t.file_date AND s.snapshot < t.snapshot
), interpolated AS (
    SELECT *, least(floor(place), 39)::INT AS j,
           vols[j + 1] * (j + 1 - place) + vols[j + 2] * (place - j) AS reading
    FROM located
), inputs AS (
    SELECT * EXCLUDE (vols), CASE WHEN reading > 0 THEN reading END AS smile_vol,
           smile_vol * sqrt(years_left) AS deviation,
           CASE WHEN cp = 1 THEN und_bid ELSE und_ask END AS bid_forward,
           CASE WHEN cp = 1 THEN und_ask ELSE und_bid END AS ask_forward
    FROM interpolated
), terms AS (
    SELECT *,
           cp * (ln(und / strike) / deviation + deviation / 2) AS d1, d1 - cp * deviation AS d2,
           cp * (ln(bid_forward / strike) / deviation + deviation / 2) AS bid_d1,
           bid_d1 - cp * deviation AS bid_d2,
           cp * (ln(ask_forward / strike) / deviation + deviation / 2) AS ask_d1,
           ask_d1 - cp * deviation AS ask_d2
    FROM inputs
)
SELECT *,
       cp * (und * normal_cdf(d1) - strike * normal_cdf(d2)) AS fair,
       cp * (bid_forward * normal_cdf(bid_d1) - strike * normal_cdf(bid_d2)) AS theo_bid,
       cp * (ask_forward * normal_cdf(ask_d1) - strike * normal_cdf(ask_d2)) AS theo_ask,
       cp * normal_cdf(d1) AS delta,
       und * exp(-d1 * d1 / 2) / sqrt(2 * pi()) * sqrt(years_left) AS vega
FROM terms
