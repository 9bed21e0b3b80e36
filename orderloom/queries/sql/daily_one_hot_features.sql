WITH
days AS (
    SELECT ship_to, order_date AS ds, max(channel) AS own_level
    FROM reseller_orders WHERE order_date IS NOT NULL AND isfinite(total_amount) GROUP BY ship_to, ds
)
SELECT ship_to, ds, 'channel_' || level AS feature, (level IS NOT DISTINCT FROM own_level)::INTEGER AS value
FROM (SELECT *, unnest((SELECT list(DISTINCT own_level) FROM days WHERE own_level IS NOT NULL)) AS level FROM days)
