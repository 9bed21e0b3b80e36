"""Input tables for the queries, stored at ``<data_dir>/<name>.parquet`` as a single file or a directory of files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.operators.lookups import STANDARD_LOOKUPS, Lookup
from orderloom.session import run_concurrently
from orderloom.sources import schemas
from orderloom.sources.files import HadoopFiles
from orderloom.sources.sizes import SizedFrame, measure
from orderloom.streaming.runner import read_parquet_stream
from orderloom.warehouse.datasets import Warehouse

TABLES = {
    "landing_files": schemas.LANDED_OBJECTS,
    "eu_orders": schemas.ORDERS,
    "us_orders": schemas.ORDERS,
    "reseller_orders": schemas.RESELLER_ORDERS,
    "temp_order_rows": schemas.ORDERS,
    "order_feed": schemas.ORDER_MESSAGES,
    "country_lookup": schemas.COUNTRIES,
    "product_catalog": schemas.PRODUCTS,
    "holiday_calendar": schemas.HOLIDAYS,
    "published_forecasts": schemas.FORECAST_RUNS,
}
SHOP_TABLES = ("eu_orders", "us_orders")
ORDER_TABLES = (*SHOP_TABLES, "reseller_orders")
LOOKUP_TABLES = tuple(lookup.table for lookup in STANDARD_LOOKUPS)

# Spark's minimum file split size under the default settings.
MIN_SPLIT_BYTES = 4 << 20


class Inputs:
    """Reads the tables in a data directory using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(TABLES[name]).parquet(self.path(name))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def stream(self, name: str) -> DataFrame:
        return read_parquet_stream(self._spark, self.path(name), TABLES[name])

    def landing(self, prefix: str = "") -> DataFrame:
        """Return the landed objects under a bucket prefix.

        Parsing them is expensive per stored byte, so a table too small to split across the cores is repartitioned.
        """
        objects = self.table("landing_files")
        parallelism = self._spark.sparkContext.defaultParallelism
        if (
            HadoopFiles(self._spark, self._folder).size_bytes(
                self.path("landing_files")
            )
            < parallelism * MIN_SPLIT_BYTES / 2
        ):
            objects = objects.repartition(parallelism, "object_name")
        return (
            objects.filter(col("object_name").startswith(prefix)) if prefix else objects
        )

    def shop_orders(self) -> DataFrame:
        """Read the orders from the first-party shops, which share one schema."""
        return self._spark.read.schema(schemas.ORDERS).parquet(
            *map(self.path, SHOP_TABLES)
        )

    def shop_order_stream(self) -> DataFrame:
        return DataFrame.unionByName(*map(self.stream, SHOP_TABLES))

    def lookups(self) -> dict[Lookup, DataFrame]:
        return {lookup: self.table(lookup.table) for lookup in STANDARD_LOOKUPS}

    def measured_lookups(self) -> dict[Lookup, SizedFrame]:
        sized_frames = run_concurrently(
            self._spark, *(partial(measure, df) for df in self.lookups().values())
        )
        return dict(zip(STANDARD_LOOKUPS, sized_frames))

    def warehouse(self, **datasets: Sequence[str]) -> Warehouse:
        """Create a scratch warehouse and attach the named tables to each dataset without copying their data."""
        warehouse = Warehouse.scratch(self._spark)
        for dataset, names in datasets.items():
            for name in names:
                warehouse.table(dataset, name).attach(self.path(name), TABLES[name])
        return warehouse
