WITH
latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_feed)
    QUALIFY order_id IS NULL
        OR row_number() OVER (PARTITION BY source, order_id ORDER BY published_at DESC, message_id DESC) = 1
)
SELECT country, timezone('UTC', ordered_at)::DATE AS ds, sum(total_amount) AS y, count(*) AS orders
FROM latest WHERE ordered_at IS NOT NULL AND isfinite(total_amount) GROUP BY country, ds
