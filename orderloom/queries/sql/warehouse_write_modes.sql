WITH
sizes AS (
    SELECT count(*) FILTER (is_eu) AS eu, count(*) FILTER (NOT is_eu) AS us,
        coalesce(sum(total_amount) FILTER (is_eu AND isfinite(total_amount)), 0) AS eu_amount,
        coalesce(sum(total_amount) FILTER (NOT is_eu AND isfinite(total_amount)), 0) AS us_amount
    FROM (SELECT true AS is_eu, * FROM eu_orders UNION ALL SELECT false, * FROM us_orders)
)
SELECT 1 AS step, 'WRITE_EMPTY' AS write_mode, if(us = 0, 'warning', 'success') AS status, us AS rows_loaded,
    us AS table_rows, us_amount AS table_amount
FROM sizes
UNION ALL SELECT 2, 'WRITE_APPEND', if(eu = 0, 'warning', 'success'), eu, us + eu, us_amount + eu_amount FROM sizes
UNION ALL SELECT 3, 'WRITE_EMPTY', if(us = 0, 'warning', 'error'), 0, us + eu, us_amount + eu_amount FROM sizes
UNION ALL SELECT 4, 'WRITE_MERGE', if(us = 0, 'warning', 'error'), 0, us + eu, us_amount + eu_amount FROM sizes
UNION ALL
SELECT 5, 'WRITE_TRUNCATE', if(eu = 0, 'warning', 'success'), eu, if(eu = 0, us, eu), if(eu = 0, us_amount, eu_amount)
FROM sizes
