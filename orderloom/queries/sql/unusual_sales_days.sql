WITH
-- include sales
, days AS (SELECT country AS series, ds, sum(total_amount) AS y FROM sales GROUP BY country, ds)
-- include closed_form
SELECT series AS country, ds, y, fitted AS expected_sales, departure / usual AS score
FROM (
    SELECT *, y - fitted - median(y - fitted) OVER country AS departure, 1.4826 * mad(y - fitted) OVER country AS usual
    FROM fit WINDOW country AS (PARTITION BY series)
)
WHERE usual >= 0.01 AND abs(departure) > 5 * usual
