WITH
-- include predictions
, days AS (
    SELECT product, model, forecast_date, list(run_date ORDER BY run_date DESC) AS dates,
        list(forecasted_sales ORDER BY run_date DESC) AS sales
    FROM predictions GROUP BY product, model, forecast_date HAVING count(*) > 1
)
SELECT product, model, forecast_date, len(dates) AS runs, dates[1] AS run_date, sales[1] AS forecasted_sales,
    dates[2] AS previous_run_date, sales[2] AS previous_sales, sales[1] - sales[2] AS change,
    change / nullif(abs(sales[2]), 0) AS relative_change
FROM days
