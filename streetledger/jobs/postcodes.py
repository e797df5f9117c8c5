"""Batch jobs that compute nearby crime statistics for every postcode, for property listings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.defaults import SEARCH_MONTHS, SEARCH_RADIUS_M
from streetledger.jobs.common import SNAPSHOT_DATE, resolve_output_dir
from streetledger.plans import estimates, surroundings
from streetledger.sinks.parquet import publish
from streetledger.sources.tables import read_tables


def publish_area_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: int = SEARCH_RADIUS_M,
    months: int = SEARCH_MONTHS,
    as_of: date = SNAPSHOT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one area summary per postcode as JSON Lines and read back the published version."""
    summaries = surroundings.build_area_summaries(
        *_read_crimes_and_postcodes(spark, data_dir), radius_m, months, as_of
    )
    return publish(
        summaries, f"{resolve_output_dir(spark, output_dir)}/area_summaries", "json"
    )


def postcode_point_pairs(
    spark: SparkSession, data_dir: str, *, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Build a reusable lookup of the street points within `radius_m` of every postcode."""
    return surroundings.find_points_in_radius(
        *_read_crimes_and_postcodes(spark, data_dir), radius_m
    )


def postcode_category_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = SEARCH_RADIUS_M,
    months: int = SEARCH_MONTHS,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Count recent crimes by category around every postcode."""
    return surroundings.count_by_category(
        *_read_crimes_and_postcodes(spark, data_dir), radius_m, months, as_of
    )


def postcode_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = SEARCH_RADIUS_M,
    months: int = SEARCH_MONTHS,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Count recent crimes by month around every postcode."""
    return surroundings.compute_monthly_trend(
        *_read_crimes_and_postcodes(spark, data_dir), radius_m, months, as_of
    )


def all_postcode_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = SEARCH_RADIUS_M,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Find the top 20 street points by crime count around every postcode, with crime types."""
    return surroundings.hotspots(
        *_read_crimes_and_postcodes(spark, data_dir), radius_m, as_of
    )


def month_crimes_within_mile(
    spark: SparkSession, data_dir: str, *, month: str = "2024-01"
) -> DataFrame:
    """Count one month's incidents within a mile of every postcode, as the feed would list them."""
    return surroundings.summarise_month_in_radius(
        *_read_crimes_and_postcodes(spark, data_dir), month
    )


def nearest_postcode_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every street point with its nearest postcode within a mile."""
    return surroundings.find_nearest_postcodes(
        *_read_crimes_and_postcodes(spark, data_dir)
    )


def postcode_yoy_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = SEARCH_RADIUS_M,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute the year-over-year crime trend around every postcode."""
    return surroundings.compute_yearly_trend(
        *_read_crimes_and_postcodes(spark, data_dir), radius_m, as_of
    )


def postcode_safety_rank(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Score every postcode against all others, and rank it within its district."""
    return surroundings.compute_safety_ranks(
        surroundings.count_nearby_crimes(
            *_read_crimes_and_postcodes(spark, data_dir), as_of=as_of
        )
    )


def postcode_distance_bands(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count crimes within four different radii of every postcode."""
    return surroundings.count_by_distance_band(
        *_read_crimes_and_postcodes(spark, data_dir), as_of
    )


def approx_postcode_total_quantiles(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate quantiles of crime totals, for banding postcodes from low to high crime."""
    return estimates.estimate_total_quantiles(
        surroundings.count_nearby_crimes(
            *_read_crimes_and_postcodes(spark, data_dir), as_of=as_of
        )
    )


def _read_crimes_and_postcodes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "crimes", "postcodes")
