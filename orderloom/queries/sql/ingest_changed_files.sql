WITH
-- include csv_files
, holders AS (
    SELECT table_name, max(object_name) AS holder, arg_max(rows_kept, object_name) AS row_count,
        max(object_name) FILTER (updated_at < TIMESTAMPTZ '2024-09-01 00:00:00+00') AS first_holder
    FROM counts WHERE rows_kept > 0 GROUP BY table_name
)
SELECT table_name AS target_table, holder AS object_name, row_count,
    CASE WHEN first_holder IS NULL THEN 'created' WHEN first_holder = holder THEN 'kept' ELSE 'replaced' END AS action
FROM holders
