WITH
-- include sales
,
-- include predictions
, points AS (
    SELECT product, model, 'forecast' AS kind, forecast_date AS ds, forecasted_sales AS value,
        if(has_range, forecast_lower_bound, NULL) AS lower, if(has_range, forecast_upper_bound, NULL) AS upper
    FROM newest_runs WHERE isfinite(forecasted_sales)
    UNION ALL
    SELECT product, model, 'actual', ds, sum(total_amount), NULL, NULL
    FROM sales JOIN (SELECT DISTINCT product, model FROM runs) USING (product) GROUP BY product, model, ds
)
SELECT *, regexp_replace(product, '[^\pL\pN]', '_', 'g') || '_' || model AS chart_name FROM points
