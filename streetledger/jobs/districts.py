"""Jobs that score, compare and forecast postcode districts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from streetledger.jobs.common import LAST_FULL_MONTH, SNAPSHOT_DATE, resolve_output_dir
from streetledger.plans import boundaries, districts, estimates, forecast, segments
from streetledger.sinks.tables import MonthlyStore
from streetledger.sources.tables import read_table, read_tables


def district_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes per district, month and category over all history."""
    return districts.count_monthly_crimes(read_table(spark, data_dir, "crimes"))


def district_score_12m(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute each district's 12-month total, 14 category counts and monthly average."""
    return districts.build_scorecard(read_table(spark, data_dir, "crimes"), as_of)


def district_yoy_trend(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the year-over-year crime trend for each district."""
    return districts.compute_yearly_trend(read_table(spark, data_dir, "crimes"), as_of)


def district_rolling_12m(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2022, 5, 1),
    last_month: date = LAST_FULL_MONTH,
) -> DataFrame:
    """Compute rolling 12-month crime totals per district and month."""
    return districts.compute_rolling_totals(
        read_table(spark, data_dir, "crimes"), first_month, last_month
    )


def district_month_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2022, 6, 1),
    last_month: date = LAST_FULL_MONTH,
) -> DataFrame:
    """Flag district months far from their recent baseline: crime spikes, duplicate loads or gaps."""
    return districts.find_anomalous_months(
        read_table(spark, data_dir, "crimes"), first_month, last_month
    )


def district_category_mix(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Show which crime categories are overrepresented in each district."""
    return districts.compute_category_shares(
        read_table(spark, data_dir, "crimes"), as_of
    )


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incident counts per district and overall."""
    return estimates.estimate_distinct_incidents(read_table(spark, data_dir, "crimes"))


def district_month_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: date = date(2021, 6, 1),
    forecast_from: date = date(2024, 3, 1),
) -> DataFrame:
    """Forecast three months of crime counts per district and return them with the actuals."""
    crimes = read_table(spark, data_dir, "crimes")
    return forecast.forecast_district_crimes(crimes, train_from, forecast_from)


def district_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts into four segments by crime category distribution."""
    return segments.cluster_districts(read_table(spark, data_dir, "crimes"))


def month_crimes_in_polygons(
    spark: SparkSession, data_dir: str, *, month: str = "2024-01"
) -> DataFrame:
    """Spatially join one month's incidents to the boundary polygons that contain them."""
    crimes, polygons = read_tables(spark, data_dir, "crimes", "district_boundaries")
    output_columns = [
        "persistent_id",
        "api_id",
        "category",
        "street_name",
        "latitude",
        "longitude",
    ]
    incidents = crimes.filter(col("crime_month") == month).select(output_columns)
    return boundaries.join_crimes_to_boundaries(incidents, polygons)


def assign_district_by_polygon(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign bulk rows to districts by polygon, write all crimes and count the reassigned rows."""
    tables = read_tables(spark, data_dir, "crimes", "district_boundaries")
    relabelled = boundaries.assign_districts(*tables)
    store = MonthlyStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/crimes_by_district"
    )
    store.replace_all(relabelled)
    return relabelled.groupBy("postcode_district", "crime_date").agg(
        count("*").alias("crime_count"), count_if("assigned").alias("assigned")
    )
