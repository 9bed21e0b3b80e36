WITH
-- include objects
SELECT object_name, is_csv, size_bytes = 0 AS is_empty, if(is_csv, table_name, NULL) AS target_table,
    if(is_csv, count(*) OVER (PARTITION BY is_csv, table_name), 0) AS files_for_table,
    if(is_csv, row_number() OVER (PARTITION BY is_csv, table_name ORDER BY object_name), NULL) AS load_order,
    files_for_table > 1 AS collision
FROM objects
