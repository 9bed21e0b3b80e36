WITH
-- include sales
SELECT country_name, category, ds, sum(total_amount) AS y, count(*) AS fact_rows
FROM sales o
LEFT JOIN country_lookup c ON o.country IS NOT DISTINCT FROM c.country_code
LEFT JOIN product_catalog p ON o.product IS NOT DISTINCT FROM p.product
GROUP BY country_name, category, ds
