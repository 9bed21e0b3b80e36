WITH
-- include csv_files
-- include typed_cells
SELECT object_name, position::INTEGER AS position, column_name,
    CASE count(cell)
        WHEN 0 THEN 'double'
        WHEN count(as_integer) THEN 'bigint'
        WHEN count(as_number) THEN 'double'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
        WHEN count(as_date) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS values_seen
FROM typed_cells GROUP BY object_name, position, column_name
