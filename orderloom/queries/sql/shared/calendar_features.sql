    isodow(ds)::INTEGER - 1 AS dayofweek, month(ds)::INTEGER AS month, year(ds)::INTEGER AS year,
    week(ds)::INTEGER AS weekofyear, dayofyear(ds)::INTEGER AS dayofyear, quarter(ds)::INTEGER AS quarter
