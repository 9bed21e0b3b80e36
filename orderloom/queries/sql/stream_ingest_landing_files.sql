WITH
-- include csv_files
SELECT object_name,
    CASE WHEN problem IS NOT NULL THEN 'error' WHEN rows_kept = 0 THEN 'skipped' ELSE 'loaded' END AS outcome,
    null_rows_dropped, rows_read - null_rows_dropped - rows_kept AS duplicates_dropped, rows_kept AS rows_loaded
FROM counts
