WITH daily AS (
    SELECT file_date, symbol, count(*) AS ticks, coalesce(max(volume), 0) AS lots,
           coalesce(max(turnover), 0) AS turnover
    FROM futures_ticks
    GROUP BY ALL
), scoped AS (
    SELECT *, 'contract' AS scope, symbol AS name,
           'product' AS parent_scope, left(symbol, 2) AS parent
    FROM daily
    UNION ALL SELECT *, 'product', left(symbol, 2), 'market', 'all' FROM daily
    UNION ALL SELECT *, 'market', 'all', NULL, NULL FROM daily
), dated AS (
    SELECT *, unnest([file_date::VARCHAR, strftime(file_date, '%G-W%V'), 'all']) AS period
    FROM scoped
), totals AS (
    SELECT scope, name, period, sum(ticks)::BIGINT AS ticks, count(DISTINCT symbol) AS contracts,
           count(DISTINCT file_date) AS days, sum(lots)::BIGINT AS lots, sum(turnover) AS turnover,
           parent_scope, parent
    FROM dated
    GROUP BY ALL
)
SELECT t.* EXCLUDE (parent_scope, parent), t.lots / nullif(p.lots, 0) AS lots_share
FROM totals t
LEFT JOIN totals p ON p.scope = t.parent_scope AND p.name = t.parent AND p.period = t.period
