"""Jobs that process saved JSON feed responses and plan API calls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.defaults import SEARCH_RADIUS_M
from streetledger.jobs.bulk_loads import get_or_create_warehouse
from streetledger.jobs.common import SNAPSHOT_DATE, resolve_output_dir
from streetledger.plans import districts, duplicates, feed, surroundings
from streetledger.sinks.warehouse import Warehouse
from streetledger.sources.feed import extract_feed_crimes
from streetledger.sources.tables import read_table, read_tables


def api_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate saved API responses to show which calls returned data and which need a retry."""
    return feed.validate_responses(read_table(spark, data_dir, "api_responses"))


def api_response_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append all incidents from saved API responses to the crimes table and return the table."""
    table = Warehouse(spark, resolve_output_dir(spark, output_dir)).crimes
    feed.append_replies(table, read_table(spark, data_dir, "api_responses"))
    return table.read()


def api_incident_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert saved API responses into the crimes table, keeping each incident's latest version."""
    table = get_or_create_warehouse(spark, data_dir, output_dir).crimes
    feed.merge_replies(table, read_table(spark, data_dir, "api_responses"))
    return table.read()


def api_to_district_trend(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute district trends from stored and fetched incidents, deduplicated by id."""
    crimes, responses = read_tables(spark, data_dir, "crimes", "api_responses")
    columns = duplicates.get_columns_through("postcode_district")
    versions = crimes.select(columns).union(
        extract_feed_crimes(responses).select(columns)
    )
    return districts.compute_yearly_trend(
        duplicates.get_latest_versions(versions), as_of
    )


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every month in the publisher's catalogues and when it was available."""
    return feed.summarise_catalogue_months(
        read_table(spark, data_dir, "month_catalogues")
    )


def latest_available_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest published month per catalogue fetch, falling back to the expected month."""
    return feed.get_latest_catalogue_months(
        read_table(spark, data_dir, "month_catalogues")
    )


def feed_call_cover(
    spark: SparkSession, data_dir: str, *, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Select well-spaced centres for one-mile API calls that cover every postcode's search area."""
    return surroundings.select_api_call_centres(
        read_table(spark, data_dir, "postcodes"), radius_m
    )
