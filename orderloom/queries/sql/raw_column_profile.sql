WITH
-- include raw_orders
, types AS (
    SELECT source_table, column_name, replace(lower(column_type), 'varchar', 'string') AS source_type
    FROM (
        SELECT 'eu_orders' AS source_table, * FROM (DESCRIBE eu_orders)
        UNION ALL SELECT 'us_orders', * FROM (DESCRIBE us_orders)
        UNION ALL SELECT 'reseller_orders', * FROM (DESCRIBE reseller_orders)
    )
)
, merged AS (
    SELECT unnest(['eu_orders', 'us_orders', 'reseller_orders']) AS source_table, column_name,
        CASE WHEN count(DISTINCT source_type) = 1 THEN min(source_type)
            WHEN bool_and(source_type IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
        END AS merged_type
    FROM types GROUP BY column_name
)
, filled AS (
    UNPIVOT (SELECT source_table, count(*) AS n, count(COLUMNS(* EXCLUDE source_table)) FROM raw_orders GROUP BY 1)
    ON COLUMNS(* EXCLUDE (source_table, n)) INTO NAME column_name VALUE value_count
)
SELECT source_table, column_name, source_type, merged_type, coalesce(n, 0) AS row_count,
    coalesce(n - value_count, 0) AS null_count
FROM merged LEFT JOIN types USING (source_table, column_name) LEFT JOIN filled USING (source_table, column_name)
