WITH
-- include sales
SELECT country, ds, sum(total_amount) AS y, max(region) AS region, max(quantity) AS quantity,
    max(if(isnan(price), NULL, price)) AS price,
-- include calendar_features
FROM sales GROUP BY country, ds HAVING count(quantity) > 0 AND count(if(isnan(price), NULL, price)) > 0
