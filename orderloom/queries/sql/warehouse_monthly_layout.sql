WITH
-- include sales
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_amount,
    count(DISTINCT country) AS countries, count(DISTINCT product) AS products, min(order_date) AS first_date,
    max(order_date) AS last_date
FROM shop_orders GROUP BY order_month
