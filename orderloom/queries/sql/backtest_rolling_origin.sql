WITH
-- include sales
, replays AS (
    SELECT product, ds, sum(total_amount) AS actual,
        (SELECT max(ds) FROM sales) - unnest([30, 60, 90, 120, 150, 180]) AS cutoff
    FROM sales GROUP BY product, ds
)
, days AS (
    SELECT concat(cutoff, ':' || product) AS series, *, if(ds <= cutoff, actual, NULL) AS y
    FROM replays WHERE ds <= cutoff + 30
)
-- include closed_form
SELECT product, cutoff, history_days AS train_days, count(*) AS test_days, sqrt(avg((fitted - actual) ^ 2)) AS rmse
FROM fit WHERE ds > cutoff GROUP BY product, cutoff, history_days
