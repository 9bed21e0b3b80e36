WITH
-- include csv_files
SELECT object_name,
    CASE WHEN header IS NULL OR data_records > rows_read THEN 'read_error'
        WHEN null_rows_dropped > 0 THEN 'has_nulls'
        WHEN distinct_rows < rows_read THEN 'has_duplicates'
        ELSE 'accepted'
    END AS verdict,
    if(verdict = 'accepted', rows_read, 0) AS rows_appended
FROM counts WHERE starts_with(object_name, 'orders/')
