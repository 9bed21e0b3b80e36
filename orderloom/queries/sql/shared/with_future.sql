, days AS (
    SELECT series, ds, y FROM history
    UNION ALL
    SELECT series, max(ds) + unnest(range(1, 31))::INTEGER, NULL FROM history GROUP BY series
)
