WITH
-- include sales
, days AS (SELECT country AS series, ds, sum(total_amount) AS y FROM sales GROUP BY country, ds)
-- include closed_form
SELECT series AS country, holiday_name, count(*) AS days_observed, avg(y - fitted) AS effect, avg(y) AS mean_sales
FROM fit JOIN (SELECT DISTINCT * FROM holiday_calendar) ON series = country_code AND ds = holiday_date
GROUP BY series, holiday_name
