runs AS (
    SELECT DISTINCT *, coalesce(isfinite(forecast_lower_bound) AND isfinite(forecast_upper_bound), false) AS has_range
    FROM published_forecasts
)
, newest_runs AS (SELECT * FROM runs QUALIFY run_date = max(run_date) OVER (PARTITION BY product, model))
, predictions AS (SELECT * FROM runs WHERE forecast_date > run_date AND isfinite(forecasted_sales))
