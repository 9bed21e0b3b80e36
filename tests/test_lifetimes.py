"""Resource lifecycle tests: tables and progress persist after a job, while temporary data is cleaned up."""

from __future__ import annotations

from pathlib import Path

from orderloom import (
    MonthlyLayout,
    Series,
    forecast_closed_form,
    forecast_reconciled,
    scratch_scope,
    transform,
)
from orderloom.plans.loads import WRITE_APPEND
from orderloom.queries.landing import catalog_change_upsert
from orderloom.sources.scratch import checkpoint_root
from orderloom.streaming.files import start_csv_ingestion


def list_checkpoint_dirs(spark):
    return set(Path(checkpoint_root(spark)).glob("*"))


def test_scratch_scope_cleans_up_query_warehouse(spark, data_dirs):
    initial_state = list_checkpoint_dirs(spark), spark.sql("SHOW DATABASES").collect()

    with scratch_scope():
        assert catalog_change_upsert(spark, data_dirs["odd"]).count()

    assert (
        list_checkpoint_dirs(spark),
        spark.sql("SHOW DATABASES").collect(),
    ) == initial_state
