WITH
-- include sales
, ahead AS (
    SELECT product, last_day + days_ahead AS ds, days_ahead
    FROM (SELECT product, max(ds) AS last_day, unnest(range(1, 31))::INTEGER AS days_ahead FROM sales GROUP BY product)
)
SELECT *,
-- include calendar_features
FROM ahead
