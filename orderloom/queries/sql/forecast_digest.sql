WITH
-- include predictions
SELECT product, model, run_date, count(*) AS forecast_days, min(forecast_date) AS first_date,
    max(forecast_date) AS last_date, sum(forecasted_sales) AS total_sales, avg(forecasted_sales) AS mean_sales,
    min(forecasted_sales) AS min_sales, max(forecasted_sales) AS max_sales,
    first(forecast_date ORDER BY forecasted_sales DESC, forecast_date) AS peak_date, bool_and(has_range) AS has_range
FROM newest_runs WHERE forecast_date > run_date AND isfinite(forecasted_sales) GROUP BY product, model, run_date
