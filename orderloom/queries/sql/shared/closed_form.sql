, lines AS (
    SELECT series, count(*) AS history_days, max(ds) - min(ds) AS span, avg(y) AS mean_y,
        avg(ds - DATE '2020-01-01') AS mean_day, regr_slope(y, ds - DATE '2020-01-01') AS slope
    FROM days WHERE y IS NOT NULL GROUP BY series HAVING count(*) >= 2
)
, with_trend AS (
    SELECT days.*, history_days, span, mean_y + slope * (ds - DATE '2020-01-01' - mean_day) AS trend
    FROM days JOIN lines ON days.series IS NOT DISTINCT FROM lines.series
)
, with_weeks AS (
    SELECT *, if(span >= 14, coalesce(avg(y - trend) OVER (PARTITION BY series, isodow(ds)), 0), 0) AS weekly
    FROM with_trend
)
, fit AS (
    SELECT *, if(span >= 730, coalesce(avg(y - trend - weekly) OVER (PARTITION BY series, month(ds)), 0), 0) AS yearly,
        trend + weekly + yearly AS fitted
    FROM with_weeks
)
