objects AS (
    SELECT *, ends_with(object_name, '.csv') AS is_csv, split_part(object_name, '/', -1) AS base,
        if(regexp_full_match(base, '\.+csv'), base, left(base, -4)) AS stem,
        regexp_replace(regexp_replace(stem, '[^A-Za-z0-9_]', '_', 'g'), '^([0-9])', '_\1') AS table_name
    FROM landing_files
)
