"""Tests that boosting and random forests trained on aggregated rows match MLlib trained on unaggregated rows."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from orderloom.functions.dates import with_calendar_features
from orderloom.operators import pooled
from orderloom.session import task_count


def test_aggregated_boosting_matches_mllib_with_fewer_training_rows(spark, monkeypatch):
    daily_df = spark.range(400 * 100).selectExpr(
        "id % 400 AS shop",
        "date_add(DATE '2024-01-01', int(id DIV 400)) AS ds",
        "(1D + shop) * (5 + weekday(ds) * int(shop > 250) + id / 9000 + pmod(xxhash64(id), 100) / 50) AS y",
    )
    row_counts, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(pooled, "ROUNDS", 5)
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda self, df: row_counts.append(df.count()) or original_fit(self, df),
    )

    actual_pdf = (
        pooled.pooled_forecast(daily_df, ["shop"], horizon=7)
        .where("is_future")
        .sort("shop", "ds")
        .toPandas()
    )

    assembler = VectorAssembler(inputCols=pooled.FEATURES, outputCol="features")
    features_df = assembler.transform(
        with_calendar_features(pooled._with_series_stats(daily_df, ["shop"], 7))
    )
    history_df = features_df.where("NOT is_future").selectExpr(
        "*", "round((y - history_mean) / unit, 9) AS label"
    )
    train_df = history_df.repartition(
        task_count(spark), "shop", "ds"
    ).sortWithinPartitions("shop", "ds")
    model = original_fit(
        GBTRegressor(
            maxIter=5, maxDepth=3, stepSize=pooled.BOOSTING_STEP, seed=pooled.SEED
        ),
        train_df,
    )
    expected_df = (
        model.transform(features_df.where("is_future"))
        .sort("shop", "ds")
        .selectExpr("history_mean + unit * prediction")
    )
    assert list(actual_pdf.forecasted_sales) == pytest.approx(
        [value for (value,) in expected_df.collect()], rel=1e-9
    )
    assert row_counts[0] <= 100 * (pooled.BINS + 1)


def test_aggregated_forest_matches_mllib_with_fewer_training_rows(spark, monkeypatch):
    daily_df = spark.range(400 * 100).selectExpr(
        "nullif(id % 400, 7) AS shop",
        "date_add(DATE '2024-01-01', int(id DIV 400) - 10 * int(id % 400 > 0)) AS ds",
        "(id % 400 - 20D) * (5 + weekday(ds) * int(id % 400 > 250) + id / 9000 + pmod(xxhash64(id), 100) / 50) AS y",
    )

    def collect_forecasts():
        future_df = pooled.pooled_forecast(
            daily_df, ["shop"], "random_forest", horizon=7
        ).where("is_future")
        return list(future_df.sort("shop", "ds").toPandas().forecasted_sales)

    monkeypatch.setattr(pooled, "TREES", 5)
    expected = collect_forecasts()
    row_counts = []
    original_fit = DecisionTreeRegressor.fit

    def spy_fit(estimator, df):
        if len(df.first().features) == len(pooled.FEATURES):
            row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(pooled, "MERGED_FOREST_DAYS", 400 * 100, raising=False)
    for estimator_cls in (DecisionTreeRegressor, RandomForestRegressor):
        monkeypatch.setattr(estimator_cls, "fit", spy_fit)

    assert len(expected) == 400 * 7 and collect_forecasts() == pytest.approx(
        expected, rel=1e-9
    )
    assert max(row_counts) <= 110 * pooled.BINS and len(row_counts) == 5


def test_aggregated_forest_matches_mllib_on_out_of_bag_bins(spark, monkeypatch):
    constant_features = (
        f"1 AS {name}" for name in pooled.FEATURES if name != "dayofweek"
    )
    train_df = spark.range(7, numPartitions=1).selectExpr(
        "int(id) AS dayofweek", *constant_features, "pow(3, id) AS label"
    )
    monkeypatch.setattr(pooled, "TREES", 5)

    actual, expected = (
        list(
            fit_predict(train_df, train_df.drop("label"), 6)
            .sort("dayofweek")
            .select("prediction")
            .toPandas()
            .prediction
        )
        for fit_predict in (
            pooled._fit_predict_aggregated_forest,
            pooled._fit_predict_forest,
        )
    )

    assert actual == pytest.approx(expected, rel=1e-9)
