WITH
-- include csv_files
-- include typed_cells
SELECT object_name, position::INTEGER AS position, column_name, count(*) - count(cell) AS null_count,
    count(*) AS row_count
FROM typed_cells GROUP BY object_name, position, column_name HAVING null_count > 0
