"""The area summary: a total, a breakdown by category and a monthly trend."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

BY_CATEGORY_TYPE = "array<struct<category_name:string,total:bigint,recent:bigint>>"
MONTHLY_TREND_TYPE = "array<struct<crime_month:string,total:bigint>>"


def count_facets(crimes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count crimes by key and `category_name`, and by key and `crime_month`, in a single scan.

    Each row has one of the two facet columns set and the other null.
    """
    grouping_sets = [[*keys, "category_name"], [*keys, "crime_month"]]
    grouped = crimes.groupingSets(grouping_sets, *keys, "category_name", "crime_month")
    return grouped.agg(F.count("*").alias("total_crimes"))


def summarise_facets(facets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum facet counts across points, then apply `nest_facets`."""
    crime_sum = F.sum("total_crimes").alias("total_crimes")
    return nest_facets(
        facets.groupBy(*keys, "category_name", "crime_month").agg(crime_sum), keys
    )


def nest_facets(facets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Nest facet counts into one row per key: `total_crimes`, `by_category` and `monthly_trend`.

    The arrays hold one count per label, regardless of the number of underlying crimes.
    """
    count = col("total_crimes")
    is_category = col("category_name").isNotNull()
    categories = collect_list(when(is_category, struct(-count, "category_name", count)))
    months = collect_list(
        when(~is_category, struct("crime_month", count.alias("total")))
    )

    def to_category_struct(entry: Column) -> Column:
        """Build a `by_category` element. `recent` covers the same period as `total`."""
        return struct(
            entry["category_name"], entry["total_crimes"], entry["total_crimes"]
        )

    return facets.groupBy(*keys).agg(
        F.sum(when(is_category, count)).alias("total_crimes"),
        transform(sort_array(categories), to_category_struct)
        .cast(BY_CATEGORY_TYPE)
        .alias("by_category"),
        sort_array(months).alias("monthly_trend"),
    )


def summary_or_empty() -> dict[str, Column]:
    """Return the summary columns, defaulting to 0 and empty arrays for areas without crimes."""
    return {
        "total_crimes": coalesce("total_crimes", lit(0)),
        "by_category": coalesce("by_category", array().cast(BY_CATEGORY_TYPE)),
        "monthly_trend": coalesce("monthly_trend", array().cast(MONTHLY_TREND_TYPE)),
    }
