WITH
-- include sales
,
-- include predictions
, actuals AS (SELECT product, ds AS forecast_date, sum(total_amount) AS actual FROM sales GROUP BY product, ds)
, scored AS (SELECT *, forecasted_sales - actual AS miss FROM predictions JOIN actuals USING (product, forecast_date))
SELECT product, model, run_date, count(*) AS days_scored, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, count(*) FILTER (has_range) AS range_days,
    count(*) FILTER (has_range AND actual BETWEEN forecast_lower_bound - 0.005 AND forecast_upper_bound + 0.005)
        AS days_in_range
FROM scored GROUP BY product, model, run_date
