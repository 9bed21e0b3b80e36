WITH
-- include csv_files
, folders AS (
    SELECT regexp_replace(object_name, '[^/]*$', '') AS folder, count(*) AS objects,
        count(*) FILTER (is_csv) AS csv_files, count(*) FILTER (rows_kept > 0) AS files_loaded,
        count(*) FILTER (rows_kept = 0 AND problem IS NULL) AS files_skipped, count(problem) AS files_errored,
        CASE WHEN files_errored > 0 THEN 'error' WHEN files_skipped > 0 OR csv_files = 0 THEN 'warning' ELSE 'success'
        END AS overall_status,
        coalesce(list(object_name ORDER BY object_name) FILTER (rows_kept = 0), []) AS problem_files
    FROM objects LEFT JOIN counts USING (object_name) GROUP BY folder
)
SELECT *, if(csv_files = 0, 'There is no CSV file.', format(
    '{} CSV files: {} loaded, {} skipped, {} failed.', csv_files, files_loaded, files_skipped, files_errored
)) AS overall_message
FROM folders
