WITH
-- include csv_files
, judged AS (
    SELECT *, CASE
        WHEN problem = 'no_content' THEN ['error', 'pending', 'pending', 'pending']
        WHEN problem = 'broken' THEN ['error', 'error', 'pending', 'pending']
        WHEN rows_read = 0 THEN ['skipped_empty', 'skipped', 'skipped', 'skipped']
        WHEN rows_kept = rows_read THEN ['success', 'success', 'not_needed', 'success']
        WHEN rows_kept = 0 THEN ['success', 'warning', 'success', 'skipped_empty']
        ELSE ['success', 'warning', 'success', 'success']
    END AS steps
    FROM counts
)
SELECT object_name, steps[1] AS read_status, steps[2] AS validation_status, steps[3] AS cleaning_status,
    steps[4] AS load_status, if(rows_read > 0, table_name, NULL) AS target_table, rows_read, rows_kept AS rows_loaded,
    rows_kept > 0 AND object_name < max(object_name) FILTER (rows_kept > 0) OVER (PARTITION BY table_name) AS replaced
FROM judged
