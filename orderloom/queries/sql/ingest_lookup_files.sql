WITH
-- include csv_files
SELECT table_name AS target_table, cells[list_position(header, 'country_code')] AS country_code,
    cells[list_position(header, 'country_name')] AS country_name, cells[list_position(header, 'product')] AS product,
    cells[list_position(header, 'category')] AS category
FROM kept WHERE starts_with(object_name, 'lookups/')
QUALIFY object_name = max(object_name) OVER (PARTITION BY table_name)
