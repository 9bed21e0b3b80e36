WITH
-- include csv_files
, layouts AS (
    SELECT header, count(*) AS files, sum(rows_read)::BIGINT AS row_count, min(updated_at) AS first_seen,
        max(updated_at) AS last_seen,
        ['order_id', 'customer_name', 'order_date', 'country', 'region', 'product', 'quantity', 'price', 'item_total',
            'total_amount'] AS standard
    FROM counts WHERE starts_with(object_name, 'orders/') AND header IS NOT NULL GROUP BY header
)
SELECT * EXCLUDE (standard),
    list_sort([name FOR name IN standard IF NOT list_contains(header, name)]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN header IF NOT list_contains(standard, name)])) AS extra_columns,
    header = standard AS is_standard
FROM layouts
