WITH
-- include csv_files
, sourced AS (
    SELECT object_name, min({'landed': updated_at, 'name': object_name}) OVER (PARTITION BY named) AS source
    FROM (
        SELECT *, [[name, cells[list_position(header, name)]] FOR name IN list_sort(list_distinct(header))] AS named
        FROM kept WHERE starts_with(object_name, 'orders/')
    )
)
SELECT object_name, count(*) AS rows_kept, count(*) FILTER (source.name != object_name) AS rows_resent,
    min(source).name AS first_source, rows_resent = count(*) AS is_full_copy
FROM sourced GROUP BY object_name HAVING rows_resent > 0
