"""Parquet tables in the Spark catalog, with staged writes and rollback on failure.

Spark's ``overwrite`` mode deletes data before writing, so a failed job loses the table and a job cannot read the table
it overwrites. Instead, each load is staged in a new directory and the catalog is then updated to point to it. If a
step fails, earlier steps are rolled back. Old files are retained for in-flight readers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from orderloom.functions.sql import is_in, literal, quote
from orderloom.outcome import JOB_ERRORS
from orderloom.sources.files import HadoopFiles, UniqueFolder
from orderloom.sources.schemas import BATCH_COLUMN
from orderloom.sources.scratch import ScratchDir

LOAD_PREFIX = "load-"
STAGING_PREFIX = "temp_"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
EXTERNAL = "EXTERNAL"
MANAGED = "MANAGED"
VIEW = "VIEW"
SCRIPTING_SETTING = "spark.sql.scripting.enabled"

# Registers a callback and its arguments to run if a later step fails.
RegisterRollback = Callable[..., object]


@dataclass(frozen=True)
class Database:
    """A catalog database and the directory that stores its tables."""

    spark: SparkSession
    name: str
    folder: str

    def change(self, statement: str) -> None:
        """Execute a DDL statement."""
        self.spark.sql(statement)

    def create(self) -> None:
        self.change(
            f"CREATE DATABASE IF NOT EXISTS {quote(self.name)} LOCATION {literal(self.folder)}"
        )

    def put_views(self, queries: Mapping[str, str]) -> None:
        """Create or replace a view for each named query, using a single script if SQL scripting is enabled."""
        statements = [
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}"
            for name, query in queries.items()
        ]
        if (
            len(statements) > 1
            and self.spark.conf.get(SCRIPTING_SETTING).lower() == "true"
        ):
            statements = [f"BEGIN {'; '.join(statements)}; END"]
        for statement in statements:
            self.change(statement)

    def qualified(self, name: str) -> str:
        return f"{quote(self.name)}.{quote(name)}"

    def table_names(self) -> list[str]:
        """List table names, excluding views. Names are lowercase, as stored in the catalog."""
        if not self.spark.catalog.databaseExists(quote(self.name)):
            return []
        tables, views = (
            self.spark.sql(f"SHOW {object_type} IN {quote(self.name)}").collect()
            for object_type in ("TABLES", "VIEWS")
        )
        return sorted(
            name
            for _, name, is_temporary in set(tables) - set(views)
            if not is_temporary
        )


@dataclass(frozen=True)
class Partitioning:
    """A layout with one directory per value of ``column`` and rows sorted by ``sort_by`` within each file."""

    column: str
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class StagedWrite:
    """Data written but not yet committed to a table. ``metrics`` includes the row count under ``rows``."""

    spark: SparkSession
    folder: UniqueFolder
    schema: StructType
    metrics: dict[str, Any]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def partition_folders(self) -> dict[str, str]:
        return {
            _parse_partition_value(name): f"{self.folder.path}/{name}"
            for name in self.folder.names()
            if "=" in name
        }


class Table:
    """A single-writer table. The table and its database are created on the first write."""

    def __init__(self, database: Database, name: str):
        self.spark = database.spark
        self.name = name
        self.full_name = database.qualified(name)
        self.folder = f"{database.folder}/{name.lower()}"
        self._database = database

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.full_name)

    def kind(self) -> str | None:
        """Return the table type (``EXTERNAL``, ``MANAGED`` or ``VIEW``), or None if the table doesn't exist."""
        return self._details()["type"] if self.exists() else None

    def read(self) -> DataFrame:
        return self.spark.table(self.full_name)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def columns(self) -> list[str]:
        """Return the column names, or an empty list if the table doesn't exist."""
        return self.read().columns if self.exists() else []

    def partition_column(self) -> str | None:
        return (
            next(iter(self._details().get("partition_columns", [])), None)
            if self.exists()
            else None
        )

    def partitions(self) -> set[str]:
        """Return the partition values as strings, or an empty set if the table doesn't exist."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
            if self.exists()
            else []
        )
        return {_parse_partition_value(row.partition) for row in partition_rows}

    def has_batch(self, batch_id: str) -> bool:
        query = f"SHOW PARTITIONS {self.full_name} {_format_partition_spec(BATCH_COLUMN, batch_id)}"
        return self.exists() and bool(self.spark.sql(query).collect())

    def superseded_folders(self) -> list[str]:
        """List unreferenced load directories. A retention job may delete them while no load is running."""
        locations = [self._location(), *self._partition_folders().values()]
        referenced_names = {part for path in locations for part in path.split("/")}
        names = HadoopFiles(self.spark, self.folder).names(self.folder)
        return [
            f"{self.folder}/{name}"
            for name in names
            if name.startswith(LOAD_PREFIX) and name not in referenced_names
        ]

    def attach(self, path: str, schema: StructType | None = None) -> None:
        """Point the table at existing Parquet data without copying it. ``replace`` does not modify those files."""
        location = HadoopFiles(self.spark, path).qualified(path)
        self._switch_to(location, schema or self.spark.read.parquet(location).schema)

    def stage(
        self, df: DataFrame, *metrics: Column, partitioning: Partitioning | None = None
    ) -> StagedWrite:
        """Stage ``df`` without exposing it to readers, collecting the named aggregate metrics during the write."""
        folder = self._new_folder()
        observed_df, observation = _observe_and_sort(df, partitioning, *metrics)
        try:
            observed_df.write.parquet(
                folder.path, partitionBy=partitioning and partitioning.column
            )
        except Exception:
            folder.discard()
            raise
        return StagedWrite(self.spark, folder, df.schema, observation.get)

    def replace(
        self, data: DataFrame | StagedWrite, partitioning: Partitioning | None = None
    ) -> int:
        """Atomically replace the data and layout, and return the row count. ``data`` may be read from this table."""
        staged = (
            data
            if isinstance(data, StagedWrite)
            else self.stage(data, partitioning=partitioning)
        )
        if partitioning:
            self._enter_anew(
                staged.folder.path,
                staged.schema,
                partitioning.column,
                staged.partition_folders(),
            )
        else:
            self._switch_to(staged.folder.path, staged.schema)
        return staged.metrics["rows"]

    def replace_by_view(self, query: str) -> None:
        """Replace the catalog entry with a view, leaving any existing table files in place."""
        if self.kind() in (None, VIEW):
            self._database.put_views({self.name: query})
            return
        with self._successor() as (view, register_rollback):
            view.replace_by_view(query)
            register_rollback(view._drop)

    def replace_partitions(
        self,
        data: DataFrame | StagedWrite,
        partitioning: Partitioning,
        partition_values: Iterable[date | int | None],
    ) -> int:
        """Overwrite the given partitions with ``data``, each atomically, leaving other partitions unchanged."""
        staged = (
            data
            if isinstance(data, StagedWrite)
            else self.stage(data, partitioning=partitioning)
        )
        cleared_partitions = {
            NULL_PARTITION if value is None else str(value): None
            for value in partition_values
        }
        with self._extending(staged.schema, partitioning.column) as register_rollback:
            self._move_partitions(
                partitioning.column,
                cleared_partitions | staged.partition_folders(),
                self.partitions(),
                register_rollback,
            )
        return staged.metrics["rows"]

    def put_batch(self, data: DataFrame | StagedWrite, batch_id: str) -> int:
        """Write a batch to its own partition. This is idempotent: a replayed batch overwrites that partition."""
        staged = data if isinstance(data, StagedWrite) else self.stage(data)
        with self._extending(
            StructType(list(staged.schema)).add(BATCH_COLUMN, "string"), BATCH_COLUMN
        ) as register_rollback:
            existing_batches = [batch_id] if self.has_batch(batch_id) else []
            self._move_partitions(
                BATCH_COLUMN,
                {batch_id: staged.folder.path},
                existing_batches,
                register_rollback,
            )
        return staged.metrics["rows"]

    def merge_batches(self, batch_ids: Sequence[str], target_batch_id: str) -> int:
        """Compact the given batches into a new batch that replaces them atomically. Others are not rewritten."""
        existing_df = self.read()
        other_batches = self.partitions().difference(batch_ids)
        staged = self.stage(
            existing_df.filter(is_in(BATCH_COLUMN, batch_ids))
            .drop(BATCH_COLUMN)
            .hint("rebalance")
        )
        locations = {
            batch_id: self._location(_format_partition_spec(BATCH_COLUMN, batch_id))
            for batch_id in other_batches
        }
        self._enter_anew(
            self._location(),
            existing_df.schema,
            BATCH_COLUMN,
            {**locations, target_batch_id: staged.folder.path},
        )
        return staged.metrics["rows"]

    def append(self, df: DataFrame, partitioning: Partitioning | None = None) -> int:
        """Append rows, matching columns by name. New columns are added to the schema; type mismatches are rejected."""
        if not self.exists():
            return self.replace(df, partitioning)
        if (
            partition_column := self.partition_column()
        ) and partition_column not in df.columns:
            raise ValueError(
                f"Table {self.name} is partitioned by {partition_column}, which the rows lack."
            )
        with ScratchDir(
            self.spark
        ) as scratch, _rollback_on_error() as register_rollback:
            if new_fields := self._missing_columns(df.schema):
                df, original_schema = scratch.save(df), self.read().schema
                self._add_columns(new_fields)
                register_rollback(
                    lambda: self._enter_anew(
                        self._location(),
                        original_schema,
                        partition_column,
                        self._partition_folders(),
                    )
                )
            if partition_column and self.kind() == EXTERNAL:
                # Spark creates new partitions under the table location, so it must not contain files from earlier loads.
                self._alter(f"SET LOCATION {literal(self._empty_folder())}")
            input_columns = {name.lower() for name in df.columns}
            aligned_df = df.selectExpr(
                *(
                    quote(name) if name.lower() in input_columns else "NULL"
                    for name in self.columns()
                )
            )
            observed_df, observation = _observe_and_sort(aligned_df, partitioning)
            observed_df.write.insertInto(self.full_name)
        return observation.get["rows"]

    def _details(self, partition_spec: str = "") -> dict[str, Any]:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.full_name} {partition_spec} AS JSON"
            ).collect()[0][0]
        )

    def _location(self, partition_spec: str = "") -> str:
        return unquote(self._details(partition_spec)["location"])

    def _partition_folders(self) -> dict[str, str]:
        partition_column = self.partition_column()
        return (
            {
                value: self._location(_format_partition_spec(partition_column, value))
                for value in self.partitions()
            }
            if partition_column
            else {}
        )

    def _new_folder(self) -> UniqueFolder:
        return HadoopFiles(self.spark, self.folder).new_folder(self.folder, LOAD_PREFIX)

    def _empty_folder(self) -> str:
        path = self._new_folder().path
        HadoopFiles(self.spark, path).make_folder(path)
        return path

    def _alter(self, clause: str) -> None:
        self._database.change(f"ALTER TABLE {self.full_name} {clause}")

    def _keyword(self) -> str:
        return VIEW if self.kind() == VIEW else "TABLE"

    def _rename(self, target: Table) -> None:
        self._database.change(
            f"ALTER {self._keyword()} {self.full_name} RENAME TO {target.full_name}"
        )

    def _drop(self) -> None:
        self._database.change(f"DROP {self._keyword()} {self.full_name}")

    def _create(
        self,
        location: str,
        schema: StructType,
        partition_column: str | None,
        register_rollback: RegisterRollback,
    ) -> None:
        self._database.create()
        partition_clause = (
            f"PARTITIONED BY ({quote(partition_column)})" if partition_column else ""
        )
        self._database.change(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({_format_columns_ddl(schema)}) "
            f"USING parquet {partition_clause} LOCATION {literal(location)}"
        )
        register_rollback(self._drop)

    def _switch_to(self, location: str, schema: StructType) -> None:
        """Point the table at unpartitioned data, reusing its catalog entry if the schema and layout are unchanged."""
        details = self._details() if self.exists() else {}
        is_plain_parquet = (
            details.get("provider") == "parquet"
            and not {"partition_columns", "num_buckets"} & details.keys()
        )
        if is_plain_parquet and _format_columns_ddl(
            self.read().schema
        ) == _format_columns_ddl(schema):
            self._alter(f"SET LOCATION {literal(location)}")
        else:
            self._enter_anew(location, schema, None, {})

    def _enter_anew(
        self,
        location: str,
        schema: StructType,
        partition_column: str | None,
        partition_locations: Mapping[str, str],
    ) -> None:
        with self._successor() as (table, register_rollback):
            table._create(location, schema, partition_column, register_rollback)
            table._move_partitions(
                partition_column, partition_locations, [], register_rollback
            )

    @contextmanager
    def _successor(self) -> Iterator[tuple[Table, RegisterRollback]]:
        """Yield a catalog entry for the caller to create. It replaces the current entry only if the block succeeds."""
        if (table_type := self.kind()) == MANAGED:
            raise ValueError(
                f"{self.name} is no external table, so replacing its entry would delete its files."
            )
        staging_table, backup_table = (
            Table(self._database, f"{STAGING_PREFIX}{uuid4().hex[:12]}_{self.name}")
            for _ in range(2)
        )
        with _rollback_on_error() as register_rollback:
            yield staging_table if table_type else self, register_rollback
            if table_type:
                for source, target in ((self, backup_table), (staging_table, self)):
                    source._rename(target)
                    register_rollback(target._rename, source)
                backup_table._drop()

    @contextmanager
    def _extending(
        self, schema: StructType, partition_column: str
    ) -> Iterator[RegisterRollback]:
        """Wrap a partition update with schema evolution. Columns are added last because the catalog can't drop them."""
        with _rollback_on_error() as register_rollback:
            new_fields = []
            if not self.exists():
                self._create(
                    self._empty_folder(), schema, partition_column, register_rollback
                )
            elif (details := self._details()).get("partition_columns") != [
                partition_column
            ]:
                raise ValueError(
                    f"Table {self.name} is not partitioned by {partition_column}."
                )
            elif details["type"] == MANAGED:
                raise ValueError(
                    f"{self.name} is no external table, so dropping a partition would delete its files."
                )
            else:
                new_fields = self._missing_columns(schema)
            yield register_rollback
            self._add_columns(new_fields)

    def _missing_columns(self, schema: StructType) -> list[StructField]:
        existing_types = {
            name.lower(): type_name for name, type_name in self.read().dtypes
        }
        for field in schema:
            type_name = field.dataType.simpleString()
            if existing_types.get(field.name.lower(), type_name) != type_name:
                raise ValueError(
                    f"Column {field.name} is {existing_types[field.name.lower()]}, not {type_name}."
                )
        return [field for field in schema if field.name.lower() not in existing_types]

    def _add_columns(self, fields: Sequence[StructField]) -> None:
        if fields:
            self._alter(f"ADD COLUMNS ({_format_columns_ddl(fields)})")

    def _move_partitions(
        self,
        partition_column: str,
        locations: Mapping[str, str | None],
        existing_values: Iterable[str],
        register_rollback: RegisterRollback,
    ) -> None:
        """Add new partitions and update the locations of existing ones. Drop partitions whose location is None."""

        def format_location_clause(value: str, location: str, keyword: str = "") -> str:
            return f"{_format_partition_spec(partition_column, value)} {keyword} LOCATION {literal(location)}"

        if new_values := [
            value for value in locations.keys() - existing_values if locations[value]
        ]:
            self._alter(
                "ADD "
                + " ".join(
                    format_location_clause(value, locations[value])
                    for value in new_values
                )
            )
            register_rollback(
                self._alter,
                "DROP "
                + ", ".join(
                    _format_partition_spec(partition_column, value)
                    for value in new_values
                ),
            )
        for value in sorted(locations.keys() & existing_values):
            previous_location = self._location(
                _format_partition_spec(partition_column, value)
            )
            if locations[value]:
                self._alter(format_location_clause(value, locations[value], "SET"))
                register_rollback(
                    self._alter, format_location_clause(value, previous_location, "SET")
                )
            else:
                self._alter(f"DROP {_format_partition_spec(partition_column, value)}")
                register_rollback(
                    self._alter,
                    f"ADD {format_location_clause(value, previous_location)}",
                )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns_sql} LIMIT 0")


@contextmanager
def _rollback_on_error() -> Iterator[RegisterRollback]:
    """Run the registered rollback callbacks in reverse order if the block raises a job error."""
    rollback_stack = ExitStack()
    try:
        yield rollback_stack.callback
    except JOB_ERRORS:
        rollback_stack.close()
        raise


def _observe_and_sort(
    df: DataFrame, partitioning: Partitioning | None, *metrics: Column
) -> tuple[DataFrame, Observation]:
    """Observe the row count and metrics during the write. The sort must come last, or the writer adds its own sort."""
    observation = Observation()
    df = df.observe(observation, expr("count(*) AS rows"), *metrics)
    return (
        df.sortWithinPartitions(partitioning.column, *partitioning.sort_by)
        if partitioning
        else df
    ), observation


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _format_partition_spec(column: str, value: str) -> str:
    return f"PARTITION ({quote(column)} = {literal(None if value == NULL_PARTITION else value)})"


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])
