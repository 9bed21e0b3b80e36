"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from orderloom.session import is_local
from orderloom.sources.files import HadoopFiles
from orderloom.sources.sizes import SizedFrame, size_metrics

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return this library's path in the shared checkpoint directory, which only local sessions may leave unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/orderloom"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory so MLlib can truncate lineage, even if it was configured after session startup."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up all scratch directories and scratch warehouses created within the block.

    Every job and every micro-batch runs in such a scope. When calling an operator or predefined query directly, wrap
    both the call and the code that consumes its result.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    if scope := _scope.get():
        scope.callback(cleanup)


class ScratchDir:
    """A temporary directory for intermediate results.

    It is deleted when its own ``with`` block or the enclosing ``scratch_scope`` exits, even on error. Without either,
    it is left in place like Spark's own checkpoints, so DataFrames returned to the caller remain readable.
    """

    def __init__(self, spark: SparkSession):
        root = checkpoint_root(spark)
        self._spark = spark
        self._folder = HadoopFiles(spark, root).new_folder(root)
        register_cleanup(self._folder.discard)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and return a scan of the written files."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_observed(
        self, df: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``save``, but also return named metrics collected during the write, without an extra pass."""
        observation = Observation()
        return self.save(df.observe(observation, *metrics)), observation.get

    def save_measured(self, df: DataFrame) -> SizedFrame:
        saved_df, metrics = self.save_observed(df, *size_metrics(df.schema))
        return SizedFrame(saved_df, **metrics)

    def save_with_values(
        self, df: DataFrame, column: str
    ) -> tuple[SizedFrame, list[Any]]:
        """Like ``save_measured``, but also return the distinct values of a low-cardinality column, such as a date."""
        saved_df, metrics = self.save_observed(
            df, *size_metrics(df.schema), collect_set(column).alias("values")
        )
        return (
            SizedFrame(saved_df, metrics["rows"], metrics["size_bytes"]),
            metrics["values"],
        )
