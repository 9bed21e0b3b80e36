WITH
-- include sales
,
-- include predictions
, ranges AS (
    SELECT product, forecast_date AS ds, run_date, forecast_lower_bound, forecast_upper_bound
    FROM runs WHERE model = 'additive' AND has_range AND run_date < forecast_date
    QUALIFY run_date = max(run_date) OVER (PARTITION BY product, forecast_date)
)
SELECT *, CASE WHEN actual_sales < forecast_lower_bound - 0.005 THEN 'below'
    WHEN actual_sales > forecast_upper_bound + 0.005 THEN 'above' END AS direction
FROM (SELECT product, ds, sum(total_amount) AS actual_sales FROM sales GROUP BY product, ds)
JOIN ranges USING (product, ds) WHERE direction IS NOT NULL
