"""Jobs that monitor the data quality of stored crimes and the health of load runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.jobs.common import SNAPSHOT_DATE
from streetledger.plans import feed, gazetteer, load_history, quality
from streetledger.sources.tables import read_table, read_tables


def crimes_quality_profile(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the rows per district that searches and views exclude or mislocate."""
    return quality.profile_districts(read_table(spark, data_dir, "crimes"), as_of)


def category_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category label mismatches between bulk and feed rows, and unscored categories."""
    return quality.profile_category_labels(read_table(spark, data_dir, "crimes"))


def bulk_api_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likely duplicate incidents loaded from both the bulk files and the feed."""
    return quality.reconcile_bulk_with_feed(read_table(spark, data_dir, "crimes"))


def street_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each street point a canonical name and count the variants that split its hotspot."""
    return gazetteer.build_street_points(read_table(spark, data_dir, "crimes"))


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrected locations for crimes that searches miss due to a coordinate error."""
    return gazetteer.coordinate_repairs(read_table(spark, data_dir, "crimes"))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident arrival lag in months, to assess the completeness of recent months."""
    return quality.compute_arrival_delays(read_table(spark, data_dir, "crimes"))


def scrape_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the audit log per target month: attempts, failures, volume and duration."""
    return load_history.summarise_load_health(
        read_table(spark, data_dir, "scrape_runs")
    )


def overlapping_scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent loads of the same district and month."""
    return load_history.find_overlapping_runs(
        read_table(spark, data_dir, "scrape_runs")
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published months with no successful load for each district."""
    runs, catalogues = read_tables(spark, data_dir, "scrape_runs", "month_catalogues")
    published_months = feed.summarise_catalogue_months(catalogues).select(
        "available_month"
    )
    return load_history.find_missing_loads(runs, published_months)


def audit_against_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads whose audit counts do not match the stored row counts."""
    return load_history.find_count_mismatches(
        *read_tables(spark, data_dir, "crimes", "scrape_runs")
    )
