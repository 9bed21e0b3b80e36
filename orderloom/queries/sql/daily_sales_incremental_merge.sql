WITH
-- include raw_orders
SELECT product, order_date AS ds, sum(total_amount) AS y, count(*) AS order_rows,
    CASE count(*) FILTER (source_table = 'reseller_orders')
        WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated'
    END AS action
FROM raw_orders WHERE order_date IS NOT NULL AND isfinite(total_amount) GROUP BY product, ds
