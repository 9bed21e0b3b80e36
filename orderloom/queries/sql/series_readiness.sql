WITH
-- include sales
, days AS (SELECT product, if(isfinite(total_amount), order_date, NULL) AS ds FROM shop_orders)
, gaps AS (SELECT *, ds - lag(ds) OVER (PARTITION BY product ORDER BY ds) - 1 AS gap FROM days)
SELECT product, count(*) - count(ds) AS skipped_rows, count(DISTINCT ds) AS history_days, min(ds) AS first_date,
    max(ds) AS last_date, coalesce(last_date - first_date + 1 - history_days, 0) AS missing_days,
    greatest(max(gap), 0) AS longest_gap, coalesce(last_date - first_date >= 14, false) AS weekly_season,
    coalesce(last_date - first_date >= 730, false) AS yearly_season, if(history_days >= 2, 'success', 'error') AS status
FROM gaps GROUP BY product
