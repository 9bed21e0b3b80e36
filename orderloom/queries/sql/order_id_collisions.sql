WITH
distinct_rows AS (
    SELECT * REPLACE (
        if(isnan(price), NULL, price) AS price, if(isnan(item_total), NULL, item_total) AS item_total,
        if(isnan(total_amount), NULL, total_amount) AS total_amount
    ), count(*) AS n
    FROM (SELECT true AS is_eu, * FROM eu_orders UNION ALL SELECT false, * FROM us_orders)
    WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, sum(if(is_eu, n, 0))::BIGINT AS eu_rows, sum(if(is_eu, 0, n))::BIGINT AS us_rows, count(*) AS versions,
    CASE WHEN eu_rows > 0 AND us_rows > 0 THEN 'across_sources' WHEN versions > 1 THEN 'reused' ELSE 'repeated'
    END AS kind
FROM distinct_rows GROUP BY order_id HAVING sum(n) > 1
