"""Scalability tests for skew handling, size-aware broadcast joins and column pruning."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, expr, row_number, spark_partition_id

from orderloom.operators.changes import apply_changes
from orderloom.operators.csv_rows import deduplicate_records, parse_records
from orderloom.operators.joins import BROADCAST_SETTING, size_aware_join
from orderloom.operators.lookups import enrich, key_figures, key_repairs, unmatched_keys
from orderloom.operators.quality import (
    deduplicate_by_fingerprint,
    deduplicate_with_counts,
)
from orderloom.operators.ranking import with_group_row_number
from orderloom.operators.seasonal import closed_form_forecast
from orderloom.operators.series import daily_totals, forecast_readiness
from orderloom.queries.inputs import Inputs
from orderloom.session import session_defaults
from orderloom.sources.csv_files import read_chunks
from orderloom.sources.landing import list_objects
from orderloom.sources.scratch import CHECKPOINT_SETTING, ScratchDir, checkpoint_root
from orderloom.sources.sizes import measure
from tests.support import assert_same_rows, plan_of, watching_actions, write_files


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffle partitions stay separate, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def count_shuffles(df):
    return len(re.findall(r"(?m)^\(\d+\) Exchange", plan_of(df)))


def max_partition_fraction(df):
    row_counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    left_df = spark.range(600, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 3 * id % 50) AS key"
    )
    right_df = spark.sql(
        "SELECT posexplode(array(NULL, NULL, 0L, 1L, 1L, 7L, 99L)) AS (value, key)"
    )

    joined_df = size_aware_join(left_df, measure(right_df), ["key"], how)

    assert "Broadcast" not in plan_of(joined_df)
    assert_same_rows(
        joined_df,
        left_df.join(right_df, left_df.key.eqNullSafe(right_df.key), how).drop(
            right_df.key
        ),
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, no_broadcasts, uncoalesced
):
    skewed_df = spark.range(4000, numPartitions=8).selectExpr("least(id, 1) AS key")

    joined_df = size_aware_join(
        skewed_df, measure(spark.range(50).toDF("key")), ["key"]
    )

    assert max_partition_fraction(joined_df) < 0.6


def test_large_file_is_parsed_and_deduplicated_across_partitions(spark, uncoalesced):
    landing_df = spark.range(1).selectExpr(
        "'backfill.csv' AS object_name",
        "now() AS updated_at",
        "9000000L AS size_bytes",
        "array_join(sequence(1, 9000), '\\n') AS content",
    )

    assert max_partition_fraction(parse_records(read_chunks(landing_df))) < 0.6
    assert max_partition_fraction(deduplicate_records(read_chunks(landing_df))) < 0.6


def test_small_files_are_deduplicated_within_input_partitions(spark, tmp_path):
    landing_dir = write_files(
        tmp_path, {f"{i}.csv": 'a\n1\na\n"1"\n' for i in range(20)}
    )
    chunks_df = read_chunks(list_objects(spark, landing_dir)).withColumn(
        "read_by", spark_partition_id()
    )

    deduplicated_df = deduplicate_records(chunks_df, "read_by")

    actual_df = deduplicated_df.selectExpr(
        "record_no", "record", "copies", "read_by = spark_partition_id()"
    )
    assert_same_rows(
        actual_df, [(0, "a", 1, True), (1, "1", 2, True), (2, "a", 1, True)] * 20
    )


def test_fingerprint_deduplication_matches_exact_deduplication(spark):
    string_values = "array(NULL, '', 'a', 'aa')"
    double_values = "array(NULL, double('NaN'), 0D, -0D, 1D)"
    df = spark.range(1).drop("id")
    for name, values in {
        "a": string_values,
        "b": string_values,
        "x": double_values,
        "y": double_values,
    }.items():
        df = df.withColumn(name, expr(f"explode({values})"))

    metric_cols = ["_copies", "_has_null"]

    assert_same_rows(
        deduplicate_by_fingerprint(df).select(metric_cols),
        deduplicate_with_counts(df).select(metric_cols),
    )


def test_merge_with_many_inserts_does_not_shuffle_target(spark):
    target_df = spark.range(1000).selectExpr("id", "'old' AS action")
    changes_df = spark.range(990, 5000).selectExpr(
        "id", "if(id < 1000, 'updated', 'inserted') AS action"
    )

    with session_defaults(
        spark, {BROADCAST_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        merged_df = apply_changes(target_df, measure(changes_df), ["id"])

        assert (count_shuffles(merged_df), merged_df.count()) == (0, 5000)


def test_range_partitioned_row_number_matches_window_function(spark, uncoalesced):
    df = spark.range(900).selectExpr(
        "if(id % 4 = 0, nullif(id % 7, 0), 3) AS key", "id * 37 % 900 AS place"
    )
    window = Window.partitionBy("key")

    expected_df = df.select(
        "*", row_number().over(window.orderBy("place")), count("*").over(window)
    )

    assert_same_rows(with_group_row_number(df, "key", "place"), expected_df)


def test_enrich_with_small_lookups_does_not_shuffle(spark, data_dirs):
    inputs = Inputs(spark, data_dirs["sf0.001"])

    assert (
        count_shuffles(enrich(inputs.shop_orders(), inputs.measured_lookups())[0]) == 0
    )


def test_landing_file_content_is_scanned_once(spark, data_dirs):
    records_df = deduplicate_records(
        read_chunks(Inputs(spark, data_dirs["sf0.001"]).table("landing_files"))
    )

    assert len(re.findall("ReadSchema: .*content", plan_of(records_df))) == 1


def test_lookup_reports_scan_orders_once(spark, data_dirs):
    inputs = Inputs(spark, data_dirs["odd"])
    reports = (key_figures, unmatched_keys, key_repairs)

    plans = [
        plan_of(report(inputs.shop_orders(), inputs.lookups())) for report in reports
    ]

    assert [len(re.findall("ReadSchema: .*total_amount", plan)) for plan in plans] == [
        1,
        0,
        0,
    ]


def test_closed_form_forecast_prunes_columns_and_adds_one_shuffle(spark, data_dirs):
    daily_df = daily_totals(
        Inputs(spark, data_dirs["sf0.001"]).shop_orders(), ["product"]
    )

    forecast_df = closed_form_forecast(daily_df, ["product"])

    assert (
        "ReadSchema: struct<order_date:date,product:string,total_amount:double>"
        in plan_of(forecast_df)
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(order_date\)", plan_of(forecast_df))
    assert count_shuffles(forecast_df) == count_shuffles(daily_df) + 1 == 2


@pytest.mark.parametrize("products", [100, 400])
def test_closed_form_forecast_bounds_partition_size_as_series_count_grows(
    spark, monkeypatch, products
):
    monkeypatch.setattr("orderloom.operators.series.DAYS_PER_TASK", 1000)
    orders_df = spark.range(products * 10).selectExpr(
        "string(id DIV 10) AS product",
        "date_add(DATE '2024-01-01', int(id % 10)) AS order_date",
        "id AS total_amount",
    )

    forecast_df = closed_form_forecast(
        daily_totals(orders_df, ["product"]), ["product"]
    )

    partition_sizes = (
        forecast_df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == products * 40 and partition_sizes.max() < 2000


def test_readiness_partially_aggregates_before_single_shuffle(spark, data_dirs):
    orders_df = Inputs(spark, data_dirs["odd"]).shop_orders()
    original_conf = spark.conf.getAll

    with watching_actions(plan_of) as plans:
        forecast_readiness(orders_df, ["product"]).collect()

    plan_nodes = re.findall(
        r"(?m)^\(\d+\) (\w*Exchange|\w*Aggregate|Window)\b", "".join(plans)
    )
    assert plan_nodes == ["SortAggregate", "Exchange", "SortAggregate"]
    assert spark.conf.getAll == original_conf


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    with ScratchDir(spark) as scratch:
        assert (
            spark.conf.get(CHECKPOINT_SETTING)
            in scratch.save(spark.range(1)).inputFiles()[0]
        )


def test_checkpoint_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
