"""Trailing periods, year-on-year comparisons and zero-filled monthly time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from streetledger.functions.dates import months_before
from streetledger.functions.numbers import percent_change, trend_label


def filter_recent(crimes: DataFrame, as_of: date | None, months: int = 12) -> DataFrame:
    """Keep crimes dated on or after the cutoff of `as_of` minus `months`.

    Crimes are dated on the first of their month, so the boundary month is included only when
    `as_of` is also the first of a month.
    """
    return crimes.filter(col("crime_date") >= months_before(as_of, months))


def count_current_and_prior_year(
    crimes: DataFrame, keys: Sequence[str], as_of: date | None
) -> DataFrame:
    """Count `crimes_current` (last 12 months) and `crimes_prior` (previous 12 months) per key."""
    is_current = col("crime_date") >= months_before(as_of, 12)
    return (
        filter_recent(crimes, as_of, 24)
        .groupBy(*keys)
        .agg(
            count_if(is_current).alias("crimes_current"),
            count_if(~is_current).alias("crimes_prior"),
        )
    )


def with_trend(yearly_counts: DataFrame) -> DataFrame:
    """Keep rows with crimes in the current period, and add `yoy_change_pct` and `trend`."""
    current = col("crimes_current")
    prior = col("crimes_prior")
    changes = yearly_counts.filter(current > 0).withColumn(
        "yoy_change_pct", percent_change(current, prior)
    )
    return changes.withColumn("trend", trend_label(col("yoy_change_pct")))


def build_district_time_series(
    crimes: DataFrame, first_month: Column, last_month: Column
) -> DataFrame:
    """Count `crimes` per district for every `month_start` in the range, filling gaps with 0."""
    first_month = trunc(first_month, "month")
    last_month = trunc(last_month, "month")
    month = trunc("crime_date", "month")
    # Group out-of-range rows under a null month so their district still appears in the result.
    month_in_range = when(month.between(first_month, last_month), month).alias("month")
    map_entry = when(col("month").isNotNull(), struct("month", "count"))
    date_spine = sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
    return (
        crimes.groupBy("postcode_district", month_in_range)
        .count()
        .groupBy("postcode_district")
        .agg(map_from_entries(collect_list(map_entry)).alias("counts"))
        .withColumn("month_start", explode(date_spine))
        .withColumn("crimes", coalesce(try_element_at("counts", "month_start"), lit(0)))
        .drop("counts")
    )
