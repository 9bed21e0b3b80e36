"""Queries that load and report on the CSV files in the landing bucket."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from orderloom.operators import audit, csv_profiles, csv_rows
from orderloom.operators.changes import label_actions
from orderloom.operators.lookups import PRODUCT
from orderloom.plans.file_loads import append_strict, load_typed_rows, quarantine
from orderloom.plans.ingest import ingest, ingest_lookups, name_in_sql
from orderloom.plans.merges import merge_catalog_changes
from orderloom.queries.inputs import Inputs
from orderloom.sources.csv_files import read_chunks
from orderloom.sources.schemas import ORDERS
from orderloom.warehouse.datasets import DW, OPS, RAW, Warehouse
from orderloom.warehouse.file_tables import ACTIVE_LOAD_FILTER

ORDER_FOLDER = "orders/"
LOOKUP_FOLDER = "lookups/"
CHANGE_FOLDER = "lookups/changes/"
FIRST_RUN_AT = datetime(2024, 9, 1, tzinfo=timezone.utc)


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing objects, identifying CSV files, their target tables and table name collisions.

    This dry run reads no file content and exposes collisions before an ingest overwrites data. Returns one row per
    object. Among files with the same ``target_table``, a higher ``load_order`` overwrites a lower one.
    """
    return audit.manifest(Inputs(spark, data_dir).table("landing_files"))


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV file into its own raw table and return the audit records.

    Returns one row per CSV file, with the status of its four steps and its row counts before and after cleaning.
    ``replaced`` flags a valid file that was superseded by another file with the same name.
    """
    outcome = ingest(
        Warehouse.scratch(spark), Inputs(spark, data_dir).landing()
    ).raise_on_failure()
    return outcome.audit.select(
        "object_name",
        *audit.STEPS,
        "target_table",
        "rows_read",
        "rows_loaded",
        "replaced",
    )


def ingest_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup files into ``dw`` and return their key and name columns as strings.

    Each stored row is returned with its ``target_table``, and with nulls for columns missing from its file. Standard
    ingest cleaning applies, so duplicate keys may remain and the code ``NA`` is parsed as null and lost.
    """
    output_columns = ("country_code", "country_name", "product", "category")
    warehouse = Warehouse.scratch(spark)
    ingest_lookups(
        warehouse, Inputs(spark, data_dir).landing(LOOKUP_FOLDER)
    ).raise_on_failure()
    return warehouse.file_tables(DW).read_texts(output_columns)


def ingest_strict_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order files that pass validation to one table and return each file's validation result.

    Use this when senders must fix invalid files instead of relying on cleaning. ``verdict`` is the first failed check:
    ``read_error``, ``has_nulls`` or ``has_duplicates``. Only ``accepted`` files are appended.
    """
    outcome = append_strict(
        Warehouse.scratch(spark),
        Inputs(spark, data_dir).landing(ORDER_FOLDER),
        "accepted_orders",
    )
    return outcome.raise_on_failure().verdicts.drop("reason")


def ingest_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files from before September 2024, then ingest newer files incrementally and report the changes.

    Demonstrates that a nightly ingest only needs to read new files. Returns one row per table, with its final source
    file and the second run's ``action``: ``created``, ``replaced`` or ``kept``.
    """
    warehouse = Warehouse.scratch(spark)
    landing = Inputs(spark, data_dir).landing()
    first_run = ingest(
        warehouse, landing.filter(col("updated_at") < FIRST_RUN_AT), only_new=True
    ).raise_on_failure()
    before_df = first_run.audit.filter(ACTIVE_LOAD_FILTER).select(
        "target_table", col("object_name").alias("held")
    )
    ingest(warehouse, landing, only_new=True).raise_on_failure()
    action = when(isnull("held"), "created").when(
        col("held") != col("object_name"), "replaced"
    )
    joined_df = (
        warehouse.file_tables(RAW)
        .listing()
        .join(before_df.hint("merge"), "target_table", "left")
    )
    row_count = col("rows_loaded").alias("row_count")
    return joined_df.select(
        "target_table",
        "object_name",
        row_count,
        action.otherwise("kept").alias("action"),
    )


def raw_tables_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every loaded table in the SQL catalog and profile its columns.

    Returns one row per table and header column, with the data type, row count, distinct count and, for numeric columns,
    the sum. All statistics are computed from the stored rows.
    """
    warehouse = Warehouse.scratch(spark)
    ingest(warehouse, Inputs(spark, data_dir).landing()).raise_on_failure()
    name_in_sql(warehouse).raise_on_failure()
    return warehouse.file_tables(RAW).describe_columns()


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall ingest status of each landing folder.

    Helps operators decide which senders to contact. The status is ``error`` if any file is unreadable, and ``warning``
    if a file has nothing to load or the folder has no CSV files. ``problem_files`` lists the affected files.
    """
    landing = Inputs(spark, data_dir).landing()
    return audit.folder_summaries(landing, read_chunks(landing))


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed files and records that don't match their header.

    An ``overlong`` or ``short`` record is listed with its record number and raw fields. A file that is ``broken`` or
    has ``no_content`` is listed once, as record 0.
    """
    warehouse = Warehouse.scratch(spark)
    quarantine(
        warehouse, Inputs(spark, data_dir).landing(), "quarantine"
    ).raise_on_failure()
    return warehouse.table(OPS, "quarantine").read()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each column in each file.

    Inference picks the narrowest of bigint, double, boolean, date and string that fits every value before cleaning. Use
    this to investigate why an amount column was loaded as a string.
    """
    records = csv_rows.parse_records(read_chunks(Inputs(spark, data_dir).landing()))
    return csv_profiles.column_profile(records).drop("null_count", "row_count")


def csv_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file null counts for the columns that contain nulls.

    Explains why cleaning dropped a file's rows. Empty fields, null markers and fields missing from short records all
    count as null; ``row_count`` is the denominator for the null rate.
    """
    return csv_profiles.null_profile(read_chunks(Inputs(spark, data_dir).landing()))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the order file headers and the standard columns.

    The transform unions by name, so a renamed column silently becomes a new one. Returns one row per distinct header,
    with its file and row counts, the period it was in use, and its missing and extra columns.
    """
    return csv_profiles.header_layouts(
        read_chunks(Inputs(spark, data_dir).landing(ORDER_FOLDER)), ORDERS.names
    )


def csv_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per file that cleaning keeps, or drops as overlong, containing nulls or duplicated.

    The three drop counts and ``rows_kept`` sum to ``data_records``. ``duplicates_found`` also includes duplicates among
    rows with nulls, which are dropped by the null check.
    """
    return csv_rows.cleaning_counts(
        csv_rows.deduplicate_records(read_chunks(Inputs(spark, data_dir).landing()))
    )


def csv_clean_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned rows of all order files into one typed table.

    Unlike in an ingest, files never overwrite each other. ``object_name`` and ``record_no`` provide row-level lineage.
    A value that cannot be cast to its column's type becomes null, and the row is kept.
    """
    warehouse = Warehouse.scratch(spark)
    load_typed_rows(
        warehouse, Inputs(spark, data_dir).landing(ORDER_FOLDER), "landed_orders"
    ).raise_on_failure()
    return warehouse.table(DW, "landed_orders").read()


def csv_cross_file_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order files that resend rows of earlier files, which the warehouse would count twice.

    Each such file is a row, with how many of its cleaned rows are old, the ``first_source`` of any of them, and whether
    it brings nothing new at all.
    """
    return csv_profiles.resent_files(
        read_chunks(Inputs(spark, data_dir).landing(ORDER_FOLDER))
    )


def catalog_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed catalog changes into the product lookup and return it with each row's action.

    A product's latest change replaces all its rows (``updated``) or adds it (``inserted``). All other catalog rows are
    ``unchanged``, including those with data quality issues.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(dw=[PRODUCT.table])
    outcome = merge_catalog_changes(
        warehouse, inputs.landing(CHANGE_FOLDER)
    ).raise_on_failure()
    return label_actions(
        warehouse.table(DW, PRODUCT.table).read(), outcome.changes, ["product"]
    )
