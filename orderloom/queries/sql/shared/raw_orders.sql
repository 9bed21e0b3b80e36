raw_orders AS (
    SELECT * REPLACE (
        if(isnan(quantity), NULL, quantity) AS quantity, if(isnan(price), NULL, price) AS price,
        if(isnan(item_total), NULL, item_total) AS item_total,
        if(isnan(total_amount), NULL, total_amount) AS total_amount, if(isnan(discount), NULL, discount) AS discount
    )
    FROM (
        SELECT 'eu_orders' AS source_table, * REPLACE (order_id::VARCHAR AS order_id) FROM eu_orders
        UNION ALL BY NAME SELECT 'us_orders' AS source_table, * REPLACE (order_id::VARCHAR AS order_id) FROM us_orders
        UNION ALL BY NAME SELECT 'reseller_orders' AS source_table, * FROM reseller_orders
    )
)
