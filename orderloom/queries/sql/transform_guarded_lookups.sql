WITH
-- include raw_orders
SELECT order_id, order_date, o.product, customer_name, ship_to, channel, quantity, o.price, discount, total_amount,
    category, if(isnan(p.price), NULL, p.price) AS price_product_lookup
FROM raw_orders o LEFT JOIN product_catalog p ON o.product IS NOT DISTINCT FROM p.product
WHERE source_table = 'reseller_orders'
