"""Reports per street point. The publisher snaps incidents to these points, so many rows share one."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, sort_array, struct

from streetledger.defaults import TOP_HOTSPOTS
from streetledger.functions.geo import POINT_COLUMNS, has_valid_coordinates
from streetledger.operators.clusters import cluster_by_distance
from streetledger.operators.graph import find_roots
from streetledger.operators.neighbours import max_weight_within
from streetledger.operators.radius import as_centres
from streetledger.operators.ranking import top_n_per_key
from streetledger.operators.skew import skew_join
from streetledger.plans.periods import count_current_and_prior_year, filter_recent
from streetledger.runtime.scratch import materialise_if_large

STREET_POINT = ("street_name", *POINT_COLUMNS)


def count_by_point(crimes: DataFrame, *labels: str) -> DataFrame:
    """Return `total_crimes` by position and `labels`, excluding invalid coordinates.

    Every spatial join starts from these counts, so points with many crimes do not cause skew.
    """
    valid_crimes = crimes.filter(has_valid_coordinates())
    return valid_crimes.groupBy(*POINT_COLUMNS, *labels).agg(
        count("*").alias("total_crimes")
    )


def filter_named_streets(crimes: DataFrame) -> DataFrame:
    """Keep crimes with a non-null street name, including empty strings."""
    return crimes.filter(col("street_name").isNotNull())


def build_street_profiles(crimes: DataFrame) -> DataFrame:
    """Return `total_crimes` and `crime_types` counts per named street point with valid coordinates."""
    crime_type = struct("category_name", col("total_crimes").alias("total"))
    return (
        count_by_point(filter_named_streets(crimes), "street_name", "category_name")
        .groupBy(*STREET_POINT)
        .agg(
            F.sum("total_crimes").alias("total_crimes"),
            sort_array(collect_list(crime_type)).alias("crime_types"),
        )
    )


def hotspot_sort_order(count_column: str = "total_crimes") -> list[Column | str]:
    """Return the sort order shared by all hotspot lists.

    Most points tie on a low count. Name and position break ties and spread them across partitions.
    """
    return [desc(count_column), *STREET_POINT]


def rank_hotspots(crimes: DataFrame, as_of: date | None = None) -> DataFrame:
    """Sort all named street points by descending crime count over the last 12 months."""
    return (
        filter_named_streets(filter_recent(crimes, as_of))
        .filter(col("latitude").isNotNull())
        .groupBy("postcode_district", *STREET_POINT)
        .agg(count("*").alias("total_crimes"), F.max("crime_date").alias("last_seen"))
        .orderBy(*hotspot_sort_order(), "postcode_district")
    )


def find_emerging_hotspots(
    crimes: DataFrame, as_of: date | None = None, limit: int = TOP_HOTSPOTS
) -> DataFrame:
    """Return the street points with the largest year-on-year crime increase in each district."""
    keys = ["postcode_district", *STREET_POINT]
    increases = (
        count_current_and_prior_year(
            filter_named_streets(crimes).filter(has_valid_coordinates()), keys, as_of
        )
        .withColumn("increase", col("crimes_current") - col("crimes_prior"))
        .filter(col("increase") > 0)
    )
    top_hotspots = top_n_per_key(
        increases,
        ["postcode_district"],
        hotspot_sort_order("increase"),
        limit,
        "hotspot_rank",
    )
    return top_hotspots.select(
        "postcode_district", "hotspot_rank", *increases.columns[1:]
    )


def cluster_hotspot_zones(
    crimes: DataFrame,
    as_of: date | None = None,
    min_crimes: int = 3,
    link_m: float = 150,
) -> DataFrame:
    """Cluster hotspots into zones by single linkage, labelling each by its first point in sort order."""
    hotspots = count_by_point(filter_recent(crimes, as_of)).filter(
        col("total_crimes") >= min_crimes
    )
    members = materialise_if_large(cluster_by_distance(hotspots, link_m))
    summaries = members.groupBy("cluster").agg(
        F.min(struct(*POINT_COLUMNS)).alias("first"),
        count("*").alias("zone_points"),
        F.sum("total_crimes").alias("zone_crimes"),
    )
    return skew_join(members, summaries, ["cluster"]).select(
        *hotspots.columns,
        col("first.latitude").alias("zone_latitude"),
        col("first.longitude").alias("zone_longitude"),
        "zone_points",
        "zone_crimes",
    )


def find_hotspot_peaks(
    crimes: DataFrame, as_of: date | None = None, step_m: float = 250
) -> DataFrame:
    """Find local maxima of the crime count by hill climbing, with totals for each peak's catchment."""
    points = materialise_if_large(count_by_point(filter_recent(crimes, as_of)))
    point_struct = struct(*points.columns)
    start_points = as_centres(points.select(*POINT_COLUMNS, point_struct.alias("node")))
    edges = max_weight_within(start_points, points, step_m, "total_crimes")
    catchments = (
        find_roots(edges.select("node", point_struct.alias("target")))
        .groupBy("root")
        .agg(
            count("*").alias("catchment_points"),
            F.sum("node.total_crimes").alias("catchment_crimes"),
            F.max("steps").alias("max_steps"),
        )
    )
    return catchments.select("root.*", *catchments.columns[1:])
