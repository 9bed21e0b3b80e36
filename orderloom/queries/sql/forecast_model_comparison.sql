WITH
-- include predictions
SELECT product, run_date, o.model, count(*) AS shared_days, sum(a.forecasted_sales) AS additive_total,
    sum(o.forecasted_sales) AS model_total, avg(abs(o.forecasted_sales - a.forecasted_sales)) AS mean_abs_difference,
    count(*) FILTER (a.has_range AND o.forecasted_sales NOT BETWEEN a.forecast_lower_bound AND a.forecast_upper_bound)
        AS days_outside_range
FROM predictions o JOIN predictions a USING (product, run_date, forecast_date)
WHERE a.model = 'additive' AND o.model != 'additive' GROUP BY product, run_date, o.model
