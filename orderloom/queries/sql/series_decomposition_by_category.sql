WITH
-- include sales
, days AS (
    SELECT category AS series, ds, sum(total_amount) AS y
    FROM sales o LEFT JOIN product_catalog p ON o.product IS NOT DISTINCT FROM p.product GROUP BY category, ds
)
-- include closed_form
SELECT series AS category, ds, y, trend, weekly, yearly, y - fitted AS remainder FROM fit
