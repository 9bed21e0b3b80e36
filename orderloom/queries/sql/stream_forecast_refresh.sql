WITH
-- include sales
, history AS (SELECT country AS series, ds, sum(total_amount) AS y FROM sales GROUP BY country, ds)
-- include with_future
-- include closed_form
SELECT series AS country, ds AS forecast_date, fitted AS forecasted_sales, history_days FROM fit WHERE y IS NULL
