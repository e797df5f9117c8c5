"""Jobs that detect crime hotspots and build map layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.jobs.common import LAST_FULL_MONTH, SNAPSHOT_DATE
from streetledger.plans import estimates, maps, streets
from streetledger.sources.tables import read_table


def street_hotspots(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Rank all street points by crime count over the last 12 months."""
    return streets.rank_hotspots(read_table(spark, data_dir, "crimes"), as_of)


def emerging_hotspots(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find the street points with the largest year-over-year crime increase in each district."""
    return streets.find_emerging_hotspots(read_table(spark, data_dir, "crimes"), as_of)


def hotspot_zones(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Cluster neighbouring high-crime street points into contiguous zones."""
    return streets.cluster_hotspot_zones(read_table(spark, data_dir, "crimes"), as_of)


def hotspot_peaks(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find the hotspots that are local maxima, with the crime count attributed to each."""
    return streets.find_hotspot_peaks(read_table(spark, data_dir, "crimes"), as_of)


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: street points that account for at least one in 2,000 of all crimes."""
    return estimates.find_heavy_hitter_streets(read_table(spark, data_dir, "crimes"))


def approx_rolling_active_streets(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2022, 5, 1),
    last_month: date = LAST_FULL_MONTH,
) -> DataFrame:
    """Estimate distinct street points per crime category over a rolling 12-month window."""
    crimes = read_table(spark, data_dir, "crimes")
    return estimates.estimate_rolling_active_points(crimes, first_month, last_month)


def map_grid_counts(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the last 12 months' crimes per Web Mercator tile at three zoom levels."""
    return maps.count_by_tile(read_table(spark, data_dir, "crimes"), as_of)


def hex_cell_counts(
    spark: SparkSession, data_dir: str, *, spacing_m: float = 500
) -> DataFrame:
    """Count crimes per month and cell of a global hexagonal grid."""
    return maps.count_by_hexagon(read_table(spark, data_dir, "crimes"), spacing_m)


def map_point_sample(
    spark: SparkSession, data_dir: str, *, as_of: date = SNAPSHOT_DATE, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample of each district's recent incidents, small enough to plot."""
    return maps.sample_incidents(
        read_table(spark, data_dir, "crimes"), as_of, seed=seed
    )
