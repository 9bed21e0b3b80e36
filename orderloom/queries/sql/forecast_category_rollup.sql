WITH
-- include predictions
SELECT category, model, run_date, forecast_date, sum(forecasted_sales) AS forecasted_sales, count(*) AS products
FROM predictions LEFT JOIN (SELECT DISTINCT product, category FROM product_catalog) USING (product)
GROUP BY category, model, run_date, forecast_date
