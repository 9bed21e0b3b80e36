WITH
-- include csv_files
-- include typed_cells
SELECT object_name, record_no,
    max(cell) FILTER (column_name = 'order_id') AS order_id,
    max(cell) FILTER (column_name = 'customer_name') AS customer_name,
    max(as_date) FILTER (column_name = 'order_date') AS order_date,
    max(cell) FILTER (column_name = 'country') AS country,
    max(cell) FILTER (column_name = 'region') AS region,
    max(cell) FILTER (column_name = 'product') AS product,
    max(as_integer) FILTER (column_name = 'quantity') AS quantity,
    max(as_number) FILTER (column_name = 'price') AS price,
    max(as_number) FILTER (column_name = 'item_total') AS item_total,
    max(as_number) FILTER (column_name = 'total_amount') AS total_amount
FROM typed_cells SEMI JOIN kept USING (object_name, record_no)
WHERE is_first AND starts_with(object_name, 'orders/') GROUP BY object_name, record_no
