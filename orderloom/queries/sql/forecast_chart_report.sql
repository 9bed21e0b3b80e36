WITH
-- include predictions
SELECT product, model, forecast_date, run_date,
    (row_number() OVER (PARTITION BY product, model ORDER BY forecast_date))::INTEGER AS point_no,
    forecasted_sales AS line_value, if(has_range, forecast_lower_bound, NULL) AS range_low,
    if(has_range, forecast_upper_bound, NULL) AS range_high
FROM newest_runs WHERE isfinite(forecasted_sales)
