"""Warehouse layers, each represented as a dataset backed by a database in the Spark catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.names import catalog_name
from orderloom.functions.sql import quote_identifiers, literal, quote
from orderloom.sources.files import HadoopFiles
from orderloom.sources.scratch import ScratchDir, register_cleanup
from orderloom.warehouse.file_tables import FileTables
from orderloom.warehouse.tables import VIEW, Database, Table

RAW = "raw"
DW = "dw"
ANALYTICS = "analytics"
BI = "BI"
OPS = "ops"


def validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(
            f"{name!r} is no valid name: use letters, digits and underscores."
        )
    return name


class Warehouse:
    """The ``raw``, ``dw``, ``analytics`` and ``BI`` layers, plus ``ops`` for logs, stored under one root directory.

    ``catalog_prefix`` is prepended to each database name so that multiple warehouses can share a catalog.
    Tables persist across sessions only if Spark is configured with a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = HadoopFiles(spark, root).qualified(root).rstrip("/")
        self.catalog_prefix = catalog_prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse in the cluster's checkpoint directory for isolated runs.

        Its files and databases are deleted when the enclosing ``scratch_scope`` exits.
        """
        warehouse = cls(
            spark, ScratchDir(spark).new_path(), f"scratch_{uuid4().hex[:12]}_"
        )

        def drop_databases() -> None:
            for (name,) in spark.sql(
                f"SHOW DATABASES LIKE '{warehouse.catalog_prefix}*'"
            ).collect():
                spark.sql(f"DROP DATABASE {quote(name)} CASCADE")

        register_cleanup(drop_databases)
        return warehouse

    def database(self, dataset: str) -> Database:
        return Database(
            self.spark,
            self.catalog_prefix + validate_name(dataset),
            f"{self.root}/{dataset}",
        )

    def table(self, dataset: str, name: str) -> Table:
        return Table(self.database(dataset), validate_name(name))

    def file_tables(self, dataset: str) -> FileTables:
        """Return the dataset's ingested file tables, which share the ``<dataset>_files`` database."""
        return FileTables(self.database(f"{dataset}_files"), self.database(dataset))

    def read(self, source: DataFrame | str, as_text: Sequence[str] = ()) -> DataFrame:
        """Read the table, view or file table ``dataset.name``. A DataFrame is returned unchanged.

        For file tables, the ``as_text`` columns are returned as raw strings instead of their inferred types.
        """
        if isinstance(source, DataFrame):
            return source
        dataset, _, name = source.partition(".")
        entry = self.entry(dataset, name)
        table_type = entry.kind()
        file_table_df = (
            self.file_tables(dataset).read(name, as_text)
            if table_type in (None, VIEW)
            else None
        )
        if file_table_df is None and table_type is None:
            raise FileNotFoundError(f"There is no table {source}.")
        return entry.read() if file_table_df is None else file_table_df

    def entry(self, dataset: str, name: str) -> Table:
        """Resolve a name to its catalog entry. File tables whose names differ only in case have separate entries."""
        if (
            catalog_name(name) != name
            and self.file_tables(dataset).read(name) is not None
        ):
            return self.table(dataset, catalog_name(name))
        return self.table(dataset, name)

    def writable(self, dataset: str, name: str) -> Table:
        """Return a table to append to, first materializing it as a catalog table if it is a file table."""
        table = self.entry(dataset, name)
        file_table_df = (
            self.file_tables(dataset).read(name)
            if table.kind() in (None, VIEW)
            else None
        )
        if file_table_df is not None:
            table.replace(file_table_df)
        return table

    def log(self, table: str, **values: str | int) -> None:
        """Append a timestamped row to a table in ``ops``. Safe to call from concurrent jobs."""
        self.table(OPS, table).put_batch(self.log_entry(**values), uuid4().hex)

    def log_entry(self, **values: str | int) -> DataFrame:
        columns = (
            f"{literal(value)} AS {quote(name)}" for name, value in values.items()
        )
        return self.spark.sql(
            f"SELECT {', '.join(columns)}, current_timestamp() AS logged_at"
        )

    def publish(
        self,
        rows: DataFrame,
        table: str,
        view: str,
        *,
        order_by: Sequence[str],
        description: str,
        labels: Mapping[str, str],
    ) -> int:
        """Overwrite a table in ``analytics``, create or replace its ``BI`` view, and return the written row count."""
        target_table = self.table(ANALYTICS, table)
        view = validate_name(view)
        row_count = target_table.replace(rows)
        self.publish_view(
            view,
            f"SELECT * FROM {target_table.full_name} ORDER BY {quote_identifiers(order_by)}",
            description,
            labels,
        )
        return row_count

    def publish_view(
        self, view: str, query: str, description: str, labels: Mapping[str, str]
    ) -> None:
        bi_database = self.database(BI)
        bi_database.create()
        properties = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in labels.items()
        )
        bi_database.change(
            f"CREATE OR REPLACE VIEW {bi_database.qualified(validate_name(view))} COMMENT {literal(description)} "
            f"TBLPROPERTIES ({properties}) AS {query}"
        )
