"""Batch reports on the area around every postcode.

The reports share one pattern: count crimes per street point, spatially join the counts to the
distinct postcode positions, aggregate per position, and join the results back to the postcodes.
Postcodes and crimes without valid coordinates are excluded.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    substring_index,
    when,
)

from streetledger.defaults import MILE_M, SEARCH_MONTHS, SEARCH_RADIUS_M, TOP_HOTSPOTS
from streetledger.functions.geo import (
    CENTRE_COLUMNS,
    POINT_COLUMNS,
    has_valid_coordinates,
)
from streetledger.operators.clusters import select_spaced_points
from streetledger.operators.neighbours import nearest_within
from streetledger.operators.radius import (
    as_centres,
    as_points,
    bundle_by_position,
    radius_join,
    explode_bundles,
)
from streetledger.operators.ranking import top_n_per_key, cumulative_value_counts
from streetledger.operators.skew import skew_join
from streetledger.plans import summaries
from streetledger.plans.periods import (
    count_current_and_prior_year,
    filter_recent,
    with_trend,
)
from streetledger.plans.streets import (
    STREET_POINT,
    hotspot_sort_order,
    count_by_point,
    build_street_profiles,
)
from streetledger.runtime.scratch import materialise_if_large

DISTANCE_BANDS_M = {
    "within_250m": 250,
    "within_500m": 500,
    "within_1000m": 1000,
    "within_mile": MILE_M,
}


def _get_postcode_centres(postcodes: DataFrame) -> DataFrame:
    return as_centres(
        postcodes.filter(has_valid_coordinates()).select("postcode", *POINT_COLUMNS)
    )


def _get_distinct_positions(postcodes: DataFrame) -> DataFrame:
    """Return the distinct postcode positions, each with its alphabetically first postcode."""
    return (
        postcodes.filter(has_valid_coordinates())
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("postcode").alias("postcode"))
    )


def _join_within_radius(
    postcodes: DataFrame, counts: DataFrame, radius_m: float
) -> DataFrame:
    return radius_join(
        counts,
        _get_postcode_centres(postcodes).select(*CENTRE_COLUMNS).distinct(),
        radius_m,
    )


def _join_to_postcodes(
    postcodes: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    return skew_join(
        _get_postcode_centres(postcodes), results, CENTRE_COLUMNS, how
    ).drop(*CENTRE_COLUMNS)


def _count_by_labels(
    crimes: DataFrame, postcodes: DataFrame, radius_m: float, *labels: str
) -> DataFrame:
    pairs = explode_bundles(
        _join_within_radius(
            postcodes, bundle_by_position(count_by_point(crimes, *labels)), radius_m
        )
    )
    return pairs.groupBy(*CENTRE_COLUMNS, *labels).agg(
        F.sum("total_crimes").alias("total")
    )


def find_points_in_radius(
    crimes: DataFrame, postcodes: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Pair each postcode with the street points within `radius_m`, using the full history."""
    pairs = radius_join(
        count_by_point(crimes), _get_postcode_centres(postcodes), radius_m
    )
    return pairs.select("postcode", *POINT_COLUMNS, "distance_m", "total_crimes")


def count_nearby_crimes(
    crimes: DataFrame,
    postcodes: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    months: int = SEARCH_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Return `total_crimes` around each postcode, including zero counts."""
    counts = _count_by_labels(filter_recent(crimes, as_of, months), postcodes, radius_m)
    return _join_to_postcodes(postcodes, counts, "left").select(
        "postcode", coalesce("total", lit(0)).alias("total_crimes")
    )


def summarise_activity(
    crimes: DataFrame, postcodes: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Return `total_crimes` and the `last_seen` date for each postcode with nearby crimes."""
    last_seen = F.max("crime_date").alias("crime_date")
    counts = (
        crimes.filter(has_valid_coordinates())
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("total"), last_seen)
    )
    results = (
        _join_within_radius(postcodes, counts, radius_m)
        .groupBy(*CENTRE_COLUMNS)
        .agg(F.sum("total").alias("total_crimes"), last_seen.alias("last_seen"))
    )
    return _join_to_postcodes(postcodes, results)


def count_by_category(
    crimes: DataFrame,
    postcodes: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    months: int = SEARCH_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Count crimes by category around each postcode. `recent` covers the same period as `total`."""
    counts = _count_by_labels(
        filter_recent(crimes, as_of, months), postcodes, radius_m, "category_name"
    )
    return _join_to_postcodes(postcodes, counts).withColumn("recent", col("total"))


def compute_monthly_trend(
    crimes: DataFrame,
    postcodes: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    months: int = SEARCH_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Count crimes by month around each postcode, omitting months without crimes."""
    counts = _count_by_labels(
        filter_recent(crimes, as_of, months), postcodes, radius_m, "crime_month"
    )
    return _join_to_postcodes(postcodes, counts)


def find_top_categories(
    crimes: DataFrame,
    postcodes: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    as_of: date | None = None,
) -> DataFrame:
    """Return the 12-month crime total and most frequent category slug around each postcode."""
    top_categories = (
        _count_by_labels(filter_recent(crimes, as_of), postcodes, radius_m, "category")
        .groupBy(*CENTRE_COLUMNS)
        .agg(
            F.sum("total").alias("total_crimes"),
            F.min(struct(-col("total"), "category"))["category"].alias("top_category"),
            F.max("total").alias("top_category_crimes"),
        )
    )
    return _join_to_postcodes(postcodes, top_categories, "left").fillna(0)


def build_area_summaries(
    crimes: DataFrame,
    postcodes: DataFrame,
    radius_m: int = SEARCH_RADIUS_M,
    months: int = SEARCH_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Build the area summary for each postcode."""
    facets = summaries.count_facets(
        filter_recent(crimes, as_of, months).filter(has_valid_coordinates()),
        POINT_COLUMNS,
    )
    results = summaries.summarise_facets(
        explode_bundles(
            _join_within_radius(postcodes, bundle_by_position(facets), radius_m)
        ),
        CENTRE_COLUMNS,
    )
    return as_points(
        skew_join(_get_postcode_centres(postcodes), results, CENTRE_COLUMNS, "left")
    ).select(
        "postcode",
        *POINT_COLUMNS,
        lit(radius_m).alias("radius_metres"),
        lit(months).alias("months_analysed"),
        *[column.alias(name) for name, column in summaries.summary_or_empty().items()],
    )


def hotspots(
    crimes: DataFrame,
    postcodes: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    as_of: date | None = None,
    limit: int = TOP_HOTSPOTS,
) -> DataFrame:
    """Return the top street points by 12-month crime count around each postcode, with crime types."""
    pairs = _join_within_radius(
        postcodes, build_street_profiles(filter_recent(crimes, as_of)), radius_m
    )
    top_hotspots = top_n_per_key(
        pairs, CENTRE_COLUMNS, hotspot_sort_order(), limit, "hotspot_rank"
    )
    results = top_hotspots.select(
        *CENTRE_COLUMNS, "hotspot_rank", *STREET_POINT, "total_crimes", "crime_types"
    )
    return _join_to_postcodes(postcodes, results)


def summarise_month_in_radius(
    crimes: DataFrame, postcodes: DataFrame, month: str, radius_m: float = MILE_M
) -> DataFrame:
    """Return one month's incident count, point count and nearest-point distance per postcode."""
    counts = count_by_point(crimes.filter(col("crime_month") == month))
    results = (
        _join_within_radius(postcodes, counts, radius_m)
        .groupBy(*CENTRE_COLUMNS)
        .agg(
            F.sum("total_crimes").alias("incidents"),
            count("*").alias("points"),
            F.min("distance_m").alias("nearest_m"),
        )
    )
    return _join_to_postcodes(postcodes, results, "left").fillna(
        0, ["incidents", "points"]
    )


def compute_yearly_trend(
    crimes: DataFrame,
    postcodes: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the year-on-year trend for each postcode with nearby crimes in the current period."""
    counts = count_current_and_prior_year(
        crimes.filter(has_valid_coordinates()), POINT_COLUMNS, as_of
    )
    sums = [F.sum(name).alias(name) for name in ("crimes_current", "crimes_prior")]
    yearly_totals = (
        _join_within_radius(postcodes, counts, radius_m)
        .groupBy(*CENTRE_COLUMNS)
        .agg(*sums)
    )
    return _join_to_postcodes(postcodes, with_trend(yearly_totals))


def count_by_distance_band(
    crimes: DataFrame, postcodes: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count the last 12 months' crimes around each postcode at four radii, using a single join."""
    counts = count_by_point(filter_recent(crimes, as_of))
    bands = [
        F.sum(when(col("distance_m") <= radius_m, col("total_crimes"))).alias(name)
        for name, radius_m in DISTANCE_BANDS_M.items()
    ]
    results = (
        _join_within_radius(postcodes, counts, max(DISTANCE_BANDS_M.values()))
        .groupBy(*CENTRE_COLUMNS)
        .agg(*bands)
    )
    return _join_to_postcodes(postcodes, results, "left").fillna(0)


def compute_safety_ranks(postcode_totals: DataFrame) -> DataFrame:
    """Rank postcodes by their `count_nearby_crimes` totals, overall and within each district."""
    district = substring_index("postcode", " ", 1).alias("postcode_district")
    totals = materialise_if_large(postcode_totals).select(
        "postcode", district, "total_crimes"
    )
    # District codes never contain a space, so this sentinel cannot collide with one.
    global_scope = "all postcodes"
    scopes = explode(array("postcode_district", lit(global_scope))).alias(
        "postcode_district"
    )
    cumulative_counts = materialise_if_large(
        cumulative_value_counts(
            totals.select(scopes, "total_crimes"), "postcode_district", "total_crimes"
        )
    )
    share_above = expr("(group_size - below - equal) / group_size").alias(
        "safer_than_share"
    )
    global_counts = cumulative_counts.filter(col("postcode_district") == global_scope)
    rank_lookup = skew_join(
        cumulative_counts,
        global_counts.select("total_crimes", share_above),
        ["total_crimes"],
    )
    join_keys = ["postcode_district", "total_crimes"]
    rank = (col("below") + 1).alias("district_rank")
    return skew_join(
        totals, rank_lookup.select(*join_keys, "safer_than_share", rank), join_keys
    )


def find_nearest_postcodes(
    crimes: DataFrame, postcodes: DataFrame, radius_m: float = MILE_M
) -> DataFrame:
    """Find the nearest postcode to each street point, or null if none is within `radius_m`."""
    points = as_centres(materialise_if_large(count_by_point(crimes)))
    nearest = nearest_within(
        points.select(*CENTRE_COLUMNS),
        _get_distinct_positions(postcodes),
        radius_m,
        "postcode",
    )
    return as_points(
        points.join(
            nearest.select(*CENTRE_COLUMNS, "postcode", "distance_m"),
            list(CENTRE_COLUMNS),
            "left",
        )
    )


def select_api_call_centres(
    postcodes: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Select well-spaced postcodes whose one-mile API calls fully cover every postcode's search circle.

    Return each postcode with its nearest selected centre.
    """
    spacing_m = MILE_M - radius_m
    candidates = materialise_if_large(_get_distinct_positions(postcodes))
    centres = candidates.join(
        select_spaced_points(candidates, spacing_m), list(POINT_COLUMNS), "left_semi"
    )
    nearest = (
        _join_within_radius(
            postcodes,
            centres.withColumnRenamed("postcode", "centre_postcode"),
            spacing_m,
        )
        .groupBy(*CENTRE_COLUMNS)
        .agg(F.min(struct("distance_m", "centre_postcode")).alias("nearest"))
        .select(*CENTRE_COLUMNS, "nearest.centre_postcode", "nearest.distance_m")
    )
    return _join_to_postcodes(postcodes, nearest)
