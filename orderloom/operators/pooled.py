"""Global tree model trained on all series, so short series benefit from patterns learned on long ones.

MLlib trains the model across the cluster on one row per series and day. The features are the calendar features and the
series' ``history_mean``. The label is the day's deviation from that mean, normalized by the scale of the series so that
the largest series do not dominate the loss.

MLlib bins each feature before fitting a tree and only splits between bins. Under squared error, days that share all
their bins are equivalent to a single row with their mean label, weighted by their count. Boosting therefore runs its
hundreds of passes over these aggregated rows. For a random forest, each tree's bootstrap sample is drawn from the
individual days and then aggregated. The aggregated row count is bounded by the calendar, not by the number of series.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise
from math import isqrt

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderloom.functions.dates import CALENDAR_FEATURES, with_calendar_features
from orderloom.functions.sql import exprs
from orderloom.functions.values import is_finite
from orderloom.models.trees import ROUNDS, SEED, TREES
from orderloom.operators.forecasting import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    resolve_tree_model,
)
from orderloom.operators.joins import size_aware_join
from orderloom.operators.series import HORIZON, series_window, with_future_days
from orderloom.session import session_defaults, run_concurrently, task_count
from orderloom.sources.scratch import ScratchDir, ensure_checkpoint_dir

# Boosted trees are additive and can be shallow; each random forest tree must model the full signal on its own.
DEFAULT_DEPTHS = {BOOSTED_TREES: 3, RANDOM_FOREST: 6}
BOOSTING_STEP = 0.1

FEATURES = [*CALENDAR_FEATURES, "level"]
BINS = 32
# MLlib picks thresholds from a 10,000-row sample, which misses a value of this frequency once in 500 million runs.
MIN_COMMON_FREQUENCY = 0.002
# A ``cell`` ID packs a day's bin indices into one integer, using this many bits per feature.
BIN_BITS = BINS.bit_length()
# Fitting trees individually takes about a thousand small jobs. Below this many days, that overhead exceeds the savings.
MERGED_FOREST_DAYS = 1_500_000
# Spark's hash aggregation probes a small first-level map. With millions of groups, nearly every lookup is a miss.
HIGH_CARDINALITY_AGG_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


def pooled_forecast(
    daily: DataFrame,
    keys: Sequence[str],
    model_type: str = BOOSTED_TREES,
    horizon: int = HORIZON,
    depth: int | None = None,
) -> DataFrame:
    """Return a forecast DataFrame (see ``operators.forecasting``) that includes each series' ``history_mean``.

    ``depth`` is the maximum tree depth (default from ``DEFAULT_DEPTHS``); each level adds one pass per boosting round.
    MLlib samples per task, so results are reproducible as long as the number of shuffle partitions is unchanged.
    """
    spark = daily.sparkSession
    model = resolve_tree_model(model_type)
    training_day_count = F.expr("count_if(sound AND NOT is_future) AS days")
    days, metrics = ScratchDir(spark).save_observed(
        _with_series_stats(daily, keys, horizon), training_day_count
    )
    features_df = with_calendar_features(days.where("sound"))
    future = features_df.where("is_future").withColumn("prediction", lit(0.0))
    if metrics["days"]:
        ensure_checkpoint_dir(spark)
        history = features_df.where("NOT is_future").selectExpr(
            "*", "round((y - history_mean) / unit, 9) AS label"
        )
        training = history.repartition(
            task_count(spark), *keys, "ds"
        ).sortWithinPartitions(*keys, "ds")
        forest_fn = (
            _fit_predict_forest
            if metrics["days"] < MERGED_FOREST_DAYS
            else _fit_predict_aggregated_forest
        )
        predict = _fit_predict_boosted_trees if model == BOOSTED_TREES else forest_fn
        future = predict(
            training.select(*FEATURES, "label"),
            future.drop("prediction"),
            depth or DEFAULT_DEPTHS[model],
        )
    predictions = future.select(
        *days.columns, F.expr("history_mean + unit * prediction AS forecasted_sales")
    )
    return predictions.unionByName(
        days.where("NOT (sound AND is_future)"), allowMissingColumns=True
    ).selectExpr(
        "* EXCEPT (unit, level, sound)",
        "double(NULL) AS forecast_lower_bound",
        "double(NULL) AS forecast_upper_bound",
        "if(sound, NULL, 'A daily sum is too large.') AS error",
    )


def _with_series_stats(
    daily: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Add future days and per-series statistics. ``level`` is rounded so that summation order does not affect it."""
    window = series_window(keys)
    return (
        with_future_days(daily.select(*keys, "ds", "y"), keys, horizon)
        .selectExpr(
            "*",
            f"count(y) {window} AS history_days",
            f"avg(y) {window} AS history_mean",
            f"greatest(avg(abs(y)) {window}, 1e-6) AS unit",
        )
        .selectExpr(
            "*", "round(history_mean, 6) AS level", f"{is_finite('unit')} AS sound"
        )
    )


def _fit_predict_forest(
    training: DataFrame, future: DataFrame, depth: int
) -> DataFrame:
    regressor = RandomForestRegressor(
        numTrees=TREES, maxDepth=depth, featureSubsetStrategy="all", seed=SEED
    )
    return regressor.fit(_assemble_features(training)).transform(
        _assemble_features(future)
    )


def _fit_predict_aggregated_forest(
    training: DataFrame, future: DataFrame, depth: int
) -> DataFrame:
    """Reproduce ``_fit_predict_forest`` with the same thresholds and samples, avoiding a full scan per tree and level.

    When two splits have identical gain, floating-point rounding in MLlib breaks the tie, so the chosen split may differ.
    """
    spark = training.sparkSession
    scratch = ScratchDir(spark)
    path = scratch.new_path()
    training.persist()
    try:
        cell_id = F.expr(_cell_id_expr(_find_split_thresholds(training))).alias("cell")
        agg_df = _aggregate_by_tree_and_cell(
            _bootstrap_samples(training.select(cell_id, "label"))
        )
        with session_defaults(spark, HIGH_CARDINALITY_AGG_SETTINGS):
            agg_df.repartition("tree").sortWithinPartitions(
                "tree", "cell"
            ).write.partitionBy("tree").parquet(path)
    finally:
        training.unpersist()

    def fit_tree(tree: int) -> Transformer:
        tree_df = spark.read.schema(agg_df.drop("tree").schema).parquet(
            f"{path}/tree={tree}"
        )
        regressor = DecisionTreeRegressor(
            maxDepth=depth, weightCol="days", predictionCol=f"tree_{tree}", seed=SEED
        )
        return regressor.setMaxBins(_max_bins_for_full_sample(tree_df.count())).fit(
            _with_cell_features(tree_df)
        )

    forest = PipelineModel(
        run_concurrently(spark, *(partial(fit_tree, tree) for tree in range(TREES)))
    )
    future_cells = future.select("*", cell_id)
    preds = forest.transform(
        _with_cell_features(scratch.save(future_cells.select("cell").distinct()))
    )
    mean = f"({' + '.join(f'tree_{tree}' for tree in range(TREES))}) / {TREES} AS prediction"
    return size_aware_join(
        future_cells,
        scratch.save_measured(preds.selectExpr("cell", mean)),
        ["cell"],
        nulls_match=False,
    )


def _bootstrap_samples(days: DataFrame) -> DataFrame:
    """Draw a bootstrap sample for each ``tree``, returning one row per draw with the day's ``cell`` and ``label``.

    ``sampleByKey`` with ``SEED + 1`` reproduces the samples MLlib's forest draws with ``SEED``. This needs the Java API:
    the PySpark version uses a different random number generator and would send every sampled row through Python.
    """
    spark = days.sparkSession
    sc = days.sparkSession.sparkContext
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    day_encoder = encoders.tuple(encoders.LONG(), encoders.DOUBLE())
    dummy_key, tree_ids = (
        sc._jsc.parallelize(list(range(count)), 1) for count in (1, TREES)
    )
    candidates = dummy_key.cartesian(
        getattr(days._jdf, "as")(day_encoder).javaRDD().cartesian(tree_ids)
    )
    # Each task sees nearly every tree and cell, so coalescing reduces the partial aggregates to shuffle.
    sample = candidates.sampleByKey(True, {0: 1.0}, SEED + 1).coalesce(
        sc.defaultParallelism
    )
    dataset = spark._jsparkSession.createDataset(
        sample.rdd(),
        encoders.tuple(encoders.INT(), encoders.tuple(day_encoder, encoders.INT())),
    )
    return DataFrame(dataset.toDF(), spark).selectExpr(
        "_2._2 AS tree", "_2._1._1 AS cell", "_2._1._2 AS label"
    )


def _aggregate_by_tree_and_cell(samples: DataFrame) -> DataFrame:
    """Compute the mean ``label`` and count of ``days`` per ``tree`` and ``cell``, using one packed key to save memory."""
    grouped = samples.groupBy(F.expr(f"cell * {TREES} + tree AS key"))
    sums = grouped.agg(*exprs("sum(label) AS total", "count(*) AS days"))
    return sums.selectExpr(
        f"key % {TREES} AS tree",
        f"key DIV {TREES} AS cell",
        "total / days AS label",
        "days",
    )


def _cell_id_expr(thresholds: Mapping[str, Sequence[float]]) -> str:
    bins = (_bin_index_expr(name, thresholds[name]) for name in FEATURES)
    return " + ".join(
        f"shiftleft(bigint({expr}), {index * BIN_BITS})"
        for index, expr in enumerate(bins)
    )


def _with_cell_features(cells: DataFrame) -> DataFrame:
    """Decode ``cell`` into features. Bin gaps shrink so an unsampled bin falls right of a split across it, as in a forest."""
    bins = {
        name: f"shiftright(cell, {index * BIN_BITS}) % {1 << BIN_BITS}"
        for index, name in enumerate(FEATURES)
    }
    return _assemble_features(
        cells.selectExpr(
            "*", *(f"-pow(3, {BINS} - {expr}) AS {name}" for name, expr in bins.items())
        )
    )


def _fit_predict_boosted_trees(
    training: DataFrame, future: DataFrame, depth: int
) -> DataFrame:
    spark = training.sparkSession
    training.persist()
    try:
        bins = {
            name: F.expr(_bin_index_expr(name, splits))
            for name, splits in _find_split_thresholds(training).items()
        }
        agg_df = (
            training.withColumns(bins)
            .groupBy(*FEATURES)
            .agg(*exprs("avg(label) AS label", "count(*) AS days"))
        )
        saved = ScratchDir(spark).save_measured(agg_df)
    finally:
        training.unpersist()
    weighted_df = saved.frame.repartition(
        spark.sparkContext.defaultParallelism, *FEATURES
    ).sortWithinPartitions(*FEATURES)
    regressor = GBTRegressor(
        lossType="squared",
        maxIter=ROUNDS,
        maxDepth=depth,
        stepSize=BOOSTING_STEP,
        seed=SEED,
    )
    regressor.setMaxBins(_max_bins_for_full_sample(saved.rows)).setWeightCol("days")
    return regressor.fit(_assemble_features(weighted_df)).transform(
        _assemble_features(future.withColumns(bins))
    )


def _max_bins_for_full_sample(rows: int) -> int:
    """Return a ``maxBins`` that keeps all bins separate. MLlib samples ``maxBins**2`` rows for splits and must see all."""
    return max(BINS, isqrt(rows)) + 1


def _assemble_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _bin_index_expr(feature: str, thresholds: Sequence[float]) -> str:
    """Build SQL for the bin index. Inlining a comparison per threshold would generate code too large for the JVM to compile."""
    return f"1 + size(filter(array({', '.join(f'{threshold}D' for threshold in thresholds)}), cut -> {feature} > cut))"


def _find_split_thresholds(training: DataFrame) -> dict[str, list[float]]:
    """Return MLlib's split thresholds per feature. With few distinct values, all frequent, these are the midpoints."""
    calendar_counts = training.groupBy(*CALENDAR_FEATURES).count().toPandas()
    # Levels span orders of magnitude. Log scaling keeps the tree shallow, which reduces the number of passes.
    thresholds = {
        "level": _full_tree_thresholds(
            training, "level", "sign(level) * log1p(abs(level))"
        )
    }
    for name in CALENDAR_FEATURES:
        value_counts = calendar_counts.groupby(name)["count"].sum()
        if (
            len(value_counts) < BINS
            and value_counts.min() >= MIN_COMMON_FREQUENCY * value_counts.sum()
        ):
            thresholds[name] = [
                (low + high) / 2 for low, high in pairwise(value_counts.index)
            ]
        else:
            thresholds[name] = _full_tree_thresholds(training, name, name)
    return thresholds


def _full_tree_thresholds(
    training: DataFrame, feature: str, label_expr: str
) -> list[float]:
    """Extract all thresholds from a single-feature tree with an increasing label. Deterministic given the rows and seed."""
    feature_df = training.select(
        array_to_vector(F.expr(f"array(double({feature}))")), F.expr(label_expr)
    )
    tree = DecisionTreeRegressor(maxDepth=30, maxBins=BINS, seed=SEED).fit(
        feature_df.toDF("features", "label")
    )
    return sorted(map(float, re.findall(r"<= (\S+)\)", tree.toDebugString)))
