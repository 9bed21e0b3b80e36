WITH
-- include raw_orders
, with_country AS (
    SELECT o.*, c.found FROM raw_orders o
    LEFT JOIN (SELECT *, true AS found FROM country_lookup) c ON o.country IS NOT DISTINCT FROM c.country_code
)
, facts AS (SELECT o.* FROM with_country o LEFT JOIN product_catalog p ON o.product IS NOT DISTINCT FROM p.product)
, unlisted AS (SELECT * FROM raw_orders o ANTI JOIN product_catalog p ON o.product IS NOT DISTINCT FROM p.product)
SELECT name AS source_table,
    (SELECT count(*) FROM raw_orders WHERE source_table = name) AS rows_read,
    (SELECT count(*) FROM with_country WHERE source_table = name) AS rows_after_country,
    (SELECT count(*) FROM facts WHERE source_table = name) AS rows_loaded,
    (SELECT count(*) FROM with_country WHERE source_table = name AND found IS NULL) AS unmatched_country,
    (SELECT count(*) FROM unlisted WHERE source_table = name) AS unmatched_product,
    (SELECT coalesce(sum(total_amount), 0) FROM raw_orders WHERE source_table = name AND isfinite(total_amount))
        AS amount_read,
    (SELECT coalesce(sum(total_amount), 0) FROM facts WHERE source_table = name AND isfinite(total_amount))
        AS amount_loaded,
    (SELECT count(order_date) FROM facts WHERE source_table = name AND isfinite(total_amount)) AS forecastable_rows
FROM unnest(['eu_orders', 'us_orders', 'reseller_orders']) AS listed(name)
