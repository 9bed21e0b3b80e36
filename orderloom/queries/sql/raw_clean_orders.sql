SELECT DISTINCT *
FROM (SELECT 'eu_orders' AS source_table, * FROM eu_orders UNION ALL SELECT 'us_orders', * FROM us_orders)
WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(price) OR isnan(item_total) OR isnan(total_amount))
