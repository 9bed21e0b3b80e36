WITH
-- include raw_orders
SELECT order_date AS ds, sum(total_amount) AS y, count(*) AS order_rows
FROM raw_orders WHERE order_date IS NOT NULL AND isfinite(total_amount) GROUP BY ds
