"""Incremental streaming jobs that process a table's new files since the last run, then stop.

Schedule a job with a fixed `output_dir` to keep its result up to date. `files_per_batch` limits
the number of files in each micro-batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.jobs.common import SNAPSHOT_DATE, resolve_output_dir
from streetledger.sinks.warehouse import Warehouse
from streetledger.sources.street_files import FILLED_COLUMNS
from streetledger.sources.tables import read_table, read_tables, stream_table
from streetledger.streaming import archives, incidents, load_status, requests


def scheduled_archive_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest street files incrementally, overwriting a month when a newer download arrives."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    lines = stream_table(spark, data_dir, "archive_lines", files_per_batch)
    archives.ingest_archive_stream(lines, warehouse, f"{warehouse.path}/archive_stream")
    return warehouse.crimes.bulk_rows().select("source_month", *FILLED_COLUMNS)


def stream_district_month_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update counts by district, month and category as incident rows arrive."""
    crimes = stream_table(spark, data_dir, "crimes", files_per_batch)
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/district_counts"
    return incidents.count_by_district(crimes, stream_dir)


def stream_postcode_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = SNAPSHOT_DATE,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update every postcode's 12-month total as incident rows arrive."""
    crimes = stream_table(spark, data_dir, "crimes", files_per_batch)
    postcodes = read_table(spark, data_dir, "postcodes")
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/postcode_totals_{as_of}"
    return incidents.total_by_postcode(crimes, postcodes, stream_dir, as_of)


def stream_api_latest_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each incident as feed responses arrive."""
    responses = stream_table(spark, data_dir, "api_responses", files_per_batch)
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/latest_incidents"
    return incidents.upsert_latest_versions(responses, stream_dir)


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Process each incoming summary request exactly once."""
    search_requests = stream_table(spark, data_dir, "search_requests", files_per_batch)
    tables = read_tables(spark, data_dir, "postcodes", "crimes")
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/search_answers"
    return requests.process_request_stream(search_requests, *tables, stream_dir)


def stream_postcode_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count incoming searches per postcode and day, to identify results worth precomputing."""
    search_requests = stream_table(spark, data_dir, "search_requests", files_per_batch)
    return requests.count_daily_searches(
        search_requests, f"{resolve_output_dir(spark, output_dir)}/search_demand"
    )


def stream_load_status(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track data freshness per district from the audit log stream."""
    runs = stream_table(spark, data_dir, "scrape_runs", files_per_batch)
    return load_status.track_load_status(
        runs, f"{resolve_output_dir(spark, output_dir)}/load_status"
    )
