shop_orders AS (SELECT * FROM eu_orders UNION ALL SELECT * FROM us_orders)
, sales AS (SELECT *, order_date AS ds FROM shop_orders WHERE order_date IS NOT NULL AND isfinite(total_amount))
