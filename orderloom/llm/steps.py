"""Checkpoint the steps of a long-running job so that it can resume after an interruption."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import HadoopFiles
from orderloom.sources.scratch import scratch_scope

# Marker file that Spark writes to an output directory once all data is committed.
SUCCESS_MARKER = "_SUCCESS"


def materialize_once(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of a step's Parquet output under a shared directory, computing it only if none is committed.

    Each attempt writes to a new subdirectory, so partial output is never read and nothing is overwritten.
    """
    files = HadoopFiles(spark, checkpoint_dir)
    for name in files.names(checkpoint_dir):
        if SUCCESS_MARKER in files.names(f"{checkpoint_dir}/{name}"):
            return f"{checkpoint_dir}/{name}"
    attempt_dir = files.new_folder(checkpoint_dir)
    with scratch_scope():
        compute().write.parquet(attempt_dir.path)
    return attempt_dir.path
