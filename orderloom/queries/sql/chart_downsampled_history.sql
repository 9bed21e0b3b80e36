WITH
-- include sales
, days AS (
    SELECT country, ds, sum(total_amount) AS y,
        (ds - min(ds) OVER series) * 200 // (max(ds) OVER series - min(ds) OVER series + 1) AS bucket
    FROM sales GROUP BY country, ds WINDOW series AS (PARTITION BY country)
)
SELECT country, bucket::INTEGER AS bucket, count(*) AS days, min(ds) AS first_date, max(ds) AS last_date,
    avg(y) AS mean_sales, min(y) AS min_sales, max(y) AS max_sales
FROM days GROUP BY country, bucket
