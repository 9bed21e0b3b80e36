WITH
-- include raw_orders
SELECT o.* EXCLUDE (source_table), country_name, country_code, c.region AS region_country_lookup, category,
    if(isnan(p.price), NULL, p.price) AS price_product_lookup
FROM raw_orders o
LEFT JOIN country_lookup c ON o.country IS NOT DISTINCT FROM c.country_code
LEFT JOIN product_catalog p ON o.product IS NOT DISTINCT FROM p.product
