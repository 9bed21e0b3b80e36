WITH
-- include csv_files
-- include typed_cells
, changes AS (
    SELECT cells[list_position(header, 'product')] AS product, cells[list_position(header, 'category')] AS category,
        price
    FROM file_rows LEFT JOIN (
        SELECT object_name, record_no, as_number AS price FROM typed_cells WHERE column_name = 'price' AND is_first
    ) USING (object_name, record_no)
    WHERE starts_with(object_name, 'lookups/changes/') AND NOT has_null AND header @> ['product', 'category']
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY updated_at DESC, object_name DESC, record_no DESC) = 1
)
SELECT *, if(product IN (SELECT product FROM product_catalog), 'updated', 'inserted') AS action FROM changes
UNION ALL
SELECT *, 'unchanged' FROM product_catalog ANTI JOIN changes USING (product)
