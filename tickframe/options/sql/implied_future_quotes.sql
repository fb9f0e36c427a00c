-- uses: modelled_options
WITH sides AS (
    SELECT *, CASE WHEN abs(delta) >= 0.01 THEN delta END AS slope,
           CASE WHEN cp = 1 THEN bp0 ELSE ap0 END AS buys_at,
           CASE WHEN cp = 1 THEN bz0 ELSE az0 END AS buys,
           CASE WHEN cp = 1 THEN ap0 ELSE bp0 END AS sells_at,
           CASE WHEN cp = 1 THEN az0 ELSE bz0 END AS sells
    FROM modelled_options
)
SELECT seq, file_date, symbol,
       CASE WHEN buys_at > 0 THEN und + (buys_at - fair) / slope END AS imp_fut_bp,
       CASE WHEN buys_at > 0 THEN buys * abs(slope) END AS imp_fut_bz,
       CASE WHEN sells_at > 0 THEN und + (sells_at - fair) / slope END AS imp_fut_ap,
       CASE WHEN sells_at > 0 THEN sells * abs(slope) END AS imp_fut_az,
       CASE WHEN last > 0 AND lastsize > 0 THEN und + (last - fair) / slope END AS imp_fut_tp,
       CASE WHEN last > 0 AND lastsize > 0 THEN lastsize * abs(slope) END AS imp_fut_tz
FROM sides
