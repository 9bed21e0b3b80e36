-- include sales
, ordered AS (
    SELECT lookup_name, key_value, count(*) AS order_rows,
        coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS amount
    FROM (
        SELECT unnest(['country', 'product']) AS lookup_name, unnest([country, product]) AS key_value, total_amount
        FROM shop_orders
    )
    GROUP BY lookup_name, key_value
)
, listed AS (
    SELECT 'country' AS lookup_name, country_code AS key_value, count(*) AS lookup_rows,
        count(DISTINCT (country_name, region)) AS distinct_rows
    FROM country_lookup GROUP BY country_code
    UNION ALL
    SELECT 'product', product, count(*), count(DISTINCT (category, if(isnan(price), NULL, price)))
    FROM product_catalog GROUP BY product
)
