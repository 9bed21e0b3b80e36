WITH
-- include sales
, history AS (SELECT product AS series, ds, sum(total_amount) AS y FROM sales GROUP BY product, ds)
-- include with_future
-- include closed_form
SELECT series AS product, ds AS forecast_date, fitted AS forecasted_sales,
    fitted - 1.2816 * stddev_samp(y - fitted) OVER (PARTITION BY series) AS forecast_lower_bound,
    fitted + 1.2816 * stddev_samp(y - fitted) OVER (PARTITION BY series) AS forecast_upper_bound, y IS NULL AS is_future
FROM fit
