"""Approximate aggregations, mostly based on fixed-size sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    last_day,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from streetledger.functions.geo import POINT_COLUMNS, has_valid_coordinates
from streetledger.functions.text import blank_to_null
from streetledger.plans.streets import STREET_POINT, filter_named_streets
from streetledger.runtime.scratch import materialise_if_large

# A theta sketch keeps the 2 ** 13 smallest hashes. It is exact up to that cardinality, has about 1%
# error above it, and is unaffected by row order or duplicates.
SKETCH_BITS = 13

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _estimate_distinct(sketch_column: str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch_column, SKETCH_BITS))


def estimate_distinct_incidents(crimes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct persistent ids per district and overall (null district)."""
    district_sketches = crimes.groupBy("postcode_district").agg(
        count("*").alias("row_count"),
        theta_sketch_agg(blank_to_null(col("persistent_id")), SKETCH_BITS).alias("ids"),
    )
    overall = district_sketches.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        _estimate_distinct("ids").alias("distinct_incidents"),
    )
    per_district = district_sketches.withColumn(
        "distinct_incidents", theta_sketch_estimate("ids")
    ).drop("ids")
    return per_district.unionByName(overall, allowMissingColumns=True)


def estimate_rolling_active_points(
    crimes: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute trailing 12-month crime counts and estimated distinct points per category and month.

    Each window includes its end month. Sketches are built once per month and merged for each window.
    """
    start = trunc(lit(first_month), "month")
    end = trunc(lit(last_month), "month")
    crime_date = col("crime_date")
    month = col("month")
    monthly_sketches = (
        crimes.filter(
            has_valid_coordinates()
            & crime_date.between(add_months(start, -11), last_day(end))
        )
        .groupBy("category", trunc(crime_date, "month").alias("month"))
        .agg(
            count("*").alias("crimes"),
            theta_sketch_agg(xxhash64(*POINT_COLUMNS), SKETCH_BITS).alias("points"),
        )
    )
    window_end_months = sequence(month, add_months(month, 11), expr("INTERVAL 1 MONTH"))
    return (
        monthly_sketches.withColumn("month_start", explode(window_end_months))
        .filter(col("month_start").between(start, end))
        .groupBy("category", "month_start")
        .agg(
            F.sum("crimes").alias("total_crimes_12m"),
            _estimate_distinct("points").alias("active_points"),
        )
    )


def estimate_total_quantiles(
    postcode_totals: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of `total_crimes` across postcodes."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = postcode_totals.agg(
        count("*").alias("postcode_count"),
        percentile_approx("total_crimes", probabilities, QUANTILE_ACCURACY).alias(
            "cuts"
        ),
    )
    percentile = get(lit(list(percentiles)), "position").alias("percent_point")
    return quantiles.select(
        "*", posexplode("cuts").alias("position", "total_crimes")
    ).select(percentile, "postcode_count", "total_crimes")


def find_heavy_hitter_streets(
    crimes: DataFrame, share_denominator: int = 2000
) -> DataFrame:
    """Find named street points with at least 1 / `share_denominator` of crimes at all such points.

    Partial aggregation per point reduces the shuffle enough to make exact counts practical.
    """
    located_crimes = filter_named_streets(crimes).filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    counts = materialise_if_large(
        located_crimes.groupBy(*STREET_POINT).agg(count("*").alias("estimated_crimes"))
    )
    return counts.withColumn(
        "all_crimes", counts.agg(F.sum("estimated_crimes")).scalar()
    ).filter(col("estimated_crimes") * share_denominator >= col("all_crimes"))
