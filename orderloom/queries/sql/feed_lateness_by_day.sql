WITH
delayed AS (
    SELECT DISTINCT message_id, source, total_amount, timezone('UTC', ordered_at)::DATE AS ds,
        greatest(timezone('UTC', published_at)::DATE - ds, 0) AS delay
    FROM order_feed WHERE ordered_at IS NOT NULL AND isfinite(total_amount)
)
SELECT source, ds, count(*) AS messages, sum(total_amount) AS amount, count(*) FILTER (delay > 0) AS late_messages,
    sum(if(delay > 0, total_amount, 0)) AS late_amount, max(delay)::INTEGER AS max_delay_days
FROM delayed GROUP BY source, ds
