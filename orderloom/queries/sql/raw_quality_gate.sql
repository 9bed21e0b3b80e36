WITH
as_lists AS (
    SELECT name, [order_id::VARCHAR, customer_name, order_date::VARCHAR, country, region, product, quantity::VARCHAR]
        AS texts, [price, item_total, total_amount] AS numbers
    FROM (SELECT 'eu_orders' AS name, * FROM eu_orders UNION ALL SELECT 'us_orders', * FROM us_orders)
    UNION ALL
    SELECT 'reseller_orders', [order_id, order_date::VARCHAR, product, customer_name, ship_to, channel],
        [quantity, price, discount, total_amount]
    FROM reseller_orders
    UNION ALL SELECT 'country_lookup', [country_name, country_code, region], [] FROM country_lookup
    UNION ALL SELECT 'product_catalog', [product, category], [price] FROM product_catalog
)
, judged AS (
    SELECT *, list_count(texts) + list_count(known) < len(texts) + len(known) AS has_null
    FROM (
        SELECT name, texts, [if(isnan(x), NULL, x) FOR x IN numbers] AS known, count(*) AS n FROM as_lists GROUP BY ALL
    )
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS rows_with_nulls, row_count - count(n) AS duplicate_rows,
    count(n) FILTER (NOT has_null) AS clean_rows,
    CASE WHEN rows_with_nulls > 0 THEN 'has_nulls' WHEN duplicate_rows > 0 THEN 'has_duplicates' ELSE 'passed'
    END AS verdict
FROM unnest(['eu_orders', 'us_orders', 'reseller_orders', 'country_lookup', 'product_catalog']) AS listed(table_name)
LEFT JOIN judged ON name = table_name GROUP BY table_name
