WITH
-- include csv_files
,
-- include sales
, editions AS (
    FROM kept WHERE starts_with(object_name, 'lookups/')
    QUALIFY object_name = max(object_name) OVER (PARTITION BY table_name)
)
, countries AS (
    SELECT 'before' AS state, country_code, country_name FROM country_lookup
    UNION ALL
    SELECT 'after', country_code, country_name FROM country_lookup
    WHERE 'country_lookup' NOT IN (SELECT table_name FROM editions)
    UNION ALL
    SELECT 'after', cells[list_position(header, 'country_code')], cells[list_position(header, 'country_name')]
    FROM editions WHERE table_name = 'country_lookup' AND 'country_code' IN header
)
, products AS (
    SELECT 'before' AS state, product, category FROM product_catalog
    UNION ALL
    SELECT 'after', product, category FROM product_catalog
    WHERE 'product_catalog' NOT IN (SELECT table_name FROM editions)
    UNION ALL
    SELECT 'after', cells[list_position(header, 'product')], cells[list_position(header, 'category')]
    FROM editions WHERE table_name = 'product_catalog' AND 'product' IN header
)
, labelled AS (
    SELECT o.state, if(isfinite(total_amount), total_amount, 0) AS amount,
        unnest(['country', 'product']) AS lookup_name, unnest([country_name, category]) AS label
    FROM (SELECT *, unnest(['before', 'after']) AS state FROM shop_orders) o
    LEFT JOIN countries c ON o.state = c.state AND o.country IS NOT DISTINCT FROM c.country_code
    LEFT JOIN products p ON o.state = p.state AND o.product IS NOT DISTINCT FROM p.product
)
SELECT lookup_name, label,
    count(*) FILTER (state = 'before') AS rows_before, count(*) FILTER (state = 'after') AS rows_after,
    sum(if(state = 'before', amount, 0)) AS amount_before, sum(if(state = 'after', amount, 0)) AS amount_after
FROM labelled GROUP BY lookup_name, label
