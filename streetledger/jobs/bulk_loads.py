"""Jobs that load the monthly street files. `output_dir` is the warehouse directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from streetledger.defaults import BACKFILL_MONTHS, UNKNOWN_DATE
from streetledger.jobs.common import (
    SNAPSHOT_DATE,
    resolve_database_name,
    resolve_output_dir,
)
from streetledger.operators.frames import literal_rows, union_all
from streetledger.plans.loading import MonthLoader, OutputMode, check_month
from streetledger.plans.quality import profile_sources
from streetledger.runtime.scratch import materialise
from streetledger.schemas import SCRAPE_RUNS
from streetledger.sinks.tables import CrimeTable, Run
from streetledger.sinks.views import VIEW_NAMES
from streetledger.sinks.warehouse import Warehouse
from streetledger.sources.archives import PackedArchives, UnpackedArchives
from streetledger.sources.street_files import FILLED_COLUMNS
from streetledger.sources.tables import read_table


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = BACKFILL_MONTHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill recent months from the ZIP archives into a new warehouse and return the rows."""
    loader = MonthLoader.open(spark, resolve_output_dir(spark, output_dir))
    loader.backfill(_read_packed_archives(spark, data_dir), months)
    return loader.warehouse.crimes.bulk_rows().select("source_month", *FILLED_COLUMNS)


def load_latest_month(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the latest archive month into the crimes table and return row counts by source."""
    warehouse = get_or_create_warehouse(spark, data_dir, output_dir)
    MonthLoader(warehouse).load_latest(_read_packed_archives(spark, data_dir))
    return profile_sources(warehouse.crimes.read())


def load_named_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = "2024-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Reload one archive month into the crimes table and return row counts by source."""
    check_month(month)
    warehouse = get_or_create_warehouse(spark, data_dir, output_dir)
    MonthLoader(warehouse).load_month(_read_packed_archives(spark, data_dir), month)
    return profile_sources(warehouse.crimes.read())


def backfill_over_stored_table(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = BACKFILL_MONTHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite stored months with revised data and report monthly row counts before and after."""
    warehouse = get_or_create_warehouse(spark, data_dir, output_dir)
    counts_before = materialise(count_stored_by_month(warehouse.crimes, "rows_before"))
    runs = MonthLoader(warehouse).backfill(
        _read_unpacked_archives(spark, data_dir), months
    )
    counts_after = count_stored_by_month(warehouse.crimes, "rows_after")
    return with_month_counts(
        build_run_report(spark, runs).drop("error_message"), counts_before, counts_after
    )


def backfill_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = BACKFILL_MONTHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Resume an interrupted backfill, skipping months that the audit log marks as complete."""
    warehouse = get_or_create_warehouse(spark, data_dir, output_dir)
    warehouse.audit.fill_once(read_table(spark, data_dir, "scrape_runs"))
    runs, skipped = MonthLoader(warehouse).resume(
        _read_unpacked_archives(spark, data_dir), months
    )
    actions = [(run.target_month, "loaded", run.records_written) for run in runs]
    actions += [(month, "skipped", 0) for month in skipped]
    schema = StructType.fromDDL(
        "target_month string, action string, records_written int"
    )
    counts_after = count_stored_by_month(warehouse.crimes, "rows_after")
    return with_month_counts(literal_rows(spark, actions, schema), counts_after)


def backfill_to_csv_only(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = BACKFILL_MONTHS,
    header: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill to one CSV per month, skipping the table and audit log, and return the CSV rows."""
    loader = MonthLoader.open(
        spark, resolve_output_dir(spark, output_dir), OutputMode.CSV, header
    )
    loader.backfill(_read_unpacked_archives(spark, data_dir), months)
    return loader.exports.read().select("file_name", *FILLED_COLUMNS)


def backfill_to_table_and_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = BACKFILL_MONTHS,
    header: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill to the table and CSV exports, and reconcile their row counts with the audit log."""
    loader = MonthLoader.open(
        spark, resolve_output_dir(spark, output_dir), OutputMode.BOTH, header
    )
    runs = loader.backfill(_read_unpacked_archives(spark, data_dir), months)
    audit_entries = loader.warehouse.audit.entries(runs)
    table_counts = (
        loader.warehouse.crimes.bulk_rows()
        .groupBy(col("source_month").alias("target_month"))
        .agg(
            count("*").alias("table_rows"),
            count_if(col("crime_date") == UNKNOWN_DATE).alias("table_epoch_dates"),
        )
    )
    csv_counts = (
        loader.exports.read()
        .groupBy(loader.exports.month_of(col("file_name")).alias("target_month"))
        .agg(
            count("*").alias("csv_rows"),
            count_if(col("crime_date").isNull()).alias("csv_empty_dates"),
        )
    )
    return with_month_counts(audit_entries, table_counts, csv_counts).select(
        "target_month",
        col("records_written").cast("int"),
        "table_rows",
        "csv_rows",
        "table_epoch_dates",
        "csv_empty_dates",
    )


def startup_tables_and_views(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = SNAPSHOT_DATE,
    backfill_months: int = 0,
    database: str = "streetledger",
    output_dir: str | None = None,
) -> DataFrame:
    """Register both tables and the four views in the catalog and return their row counts.

    Setup is idempotent. If set, `backfill_months` also loads that many months from the archives.
    """
    database = resolve_database_name(database, output_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    warehouse.register(database, as_of)
    warehouse.crimes.fill_once(read_table(spark, data_dir, "crimes"))
    warehouse.audit.fill_once(read_table(spark, data_dir, "scrape_runs"))
    if backfill_months:
        MonthLoader(warehouse).backfill(
            _read_packed_archives(spark, data_dir), backfill_months
        )

    # Re-register as a restart would, so the counts reflect persisted data rather than cached state.
    Warehouse(spark, warehouse.path).register(database, as_of)
    object_types = dict.fromkeys(["crimes", "scrape_runs"], "table") | dict.fromkeys(
        VIEW_NAMES, "view"
    )
    return union_all(
        spark.table(f"{database}.{name}").select(
            lit(name).alias("object_name"),
            lit(object_type).alias("object_type"),
            count("*").alias("row_count"),
        )
        for name, object_type in object_types.items()
    )


def get_or_create_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Open the warehouse in `output_dir`, seeding a new one with the crimes in `data_dir`."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    warehouse.crimes.fill_once(read_table(spark, data_dir, "crimes"))
    return warehouse


def build_run_report(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return the outcome of each run, omitting the non-deterministic run id and timestamps."""
    counts = [col(name).cast("int") for name in ("records_found", "records_written")]
    return literal_rows(spark, runs, SCRAPE_RUNS).select(
        "target_month", "postcode_district", "status", *counts, "error_message"
    )


def count_stored_by_month(table: CrimeTable, name: str) -> DataFrame:
    """Count bulk-loaded rows per file month (`target_month`), aliasing the count as `name`."""
    month = col("source_month").alias("target_month")
    return table.bulk_rows().groupBy(month).agg(count("*").alias(name))


def with_month_counts(report: DataFrame, *counts: DataFrame) -> DataFrame:
    """Left-join counts to a report on `target_month`, filling missing counts with 0."""
    for count_df in counts:
        report = report.join(count_df, "target_month", "left")
    return report.fillna(0)


def _read_packed_archives(spark: SparkSession, data_dir: str) -> PackedArchives:
    return PackedArchives(read_table(spark, data_dir, "archive_zips"))


def _read_unpacked_archives(spark: SparkSession, data_dir: str) -> UnpackedArchives:
    return UnpackedArchives(read_table(spark, data_dir, "archive_lines"))
