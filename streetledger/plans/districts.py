"""Reports per postcode district."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    trunc,
    when,
)

from streetledger.defaults import SCORED_CATEGORIES
from streetledger.functions.numbers import round_one_decimal
from streetledger.operators.skew import skew_join
from streetledger.plans.periods import (
    count_current_and_prior_year,
    build_district_time_series,
    filter_recent,
    with_trend,
)
from streetledger.runtime.scratch import materialise_if_large

MONTH_COUNT_KEYS = (
    "postcode_district",
    "crime_month",
    "crime_date",
    "category",
    "category_name",
)

# A month is anomalous above baseline * SPIKE_FACTOR or below baseline / SPIKE_FACTOR.
# Baselines under MIN_BASELINE are too small to be reliable.
SPIKE_FACTOR = 2
MIN_BASELINE = 5


def count_monthly_crimes(crimes: DataFrame) -> DataFrame:
    """Count crimes per district, month and category over all history, latest and largest first."""
    counts = crimes.groupBy(*MONTH_COUNT_KEYS).agg(F.count("*").alias("crime_count"))
    return counts.orderBy(
        "postcode_district", desc("crime_date"), desc("crime_count"), "category_name"
    )


def build_scorecard(crimes: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each district's 12-month total, scored category counts and monthly average.

    Category slugs must match exactly, so other spellings count in the total only.
    """
    category = col("category")
    category_counts = [
        count_if(category == slug).alias(name)
        for name, slug in SCORED_CATEGORIES.items()
    ]
    return (
        filter_recent(crimes, as_of)
        .groupBy("postcode_district")
        .agg(F.count("*").alias("total_crimes_12m"), *category_counts)
        .withColumn(
            "avg_crimes_per_month", round_one_decimal(col("total_crimes_12m") / 12)
        )
        .orderBy(desc("total_crimes_12m"), "postcode_district")
    )


def compute_yearly_trend(crimes: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each district's year-over-year crime trend, largest percentage increase first."""
    yearly_counts = count_current_and_prior_year(crimes, ["postcode_district"], as_of)
    return with_trend(yearly_counts).orderBy(
        desc_nulls_last("yoy_change_pct"), "postcode_district"
    )


def _month_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("postcode_district")
        .orderBy("month_start")
        .rowsBetween(start_offset, end_offset)
    )


def compute_rolling_totals(
    crimes: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each district's count and trailing 12-month total for every month in a range."""
    range_start = trunc(lit(first_month), "month")
    return (
        build_district_time_series(
            crimes, add_months(range_start, -11), lit(last_month)
        )
        .withColumn("total_crimes_12m", F.sum("crimes").over(_month_window(-11, 0)))
        .filter(col("month_start") >= range_start)
        .withColumnRenamed("crimes", "crimes_in_month")
        .withColumn(
            "avg_crimes_per_month", round_one_decimal(col("total_crimes_12m") / 12)
        )
    )


def find_anomalous_months(
    crimes: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Find months in which a district's count is far above or below its prior 12-month mean.

    These can indicate crime waves, duplicate loads or missing data.
    """
    range_start = trunc(lit(first_month), "month")
    count = col("crimes")
    baseline = col("baseline")
    direction = when(count > baseline * SPIKE_FACTOR, "spike").when(
        count < baseline / SPIKE_FACTOR, "drop"
    )
    return (
        build_district_time_series(
            crimes, add_months(range_start, -12), lit(last_month)
        )
        .withColumn("baseline", F.sum(count).over(_month_window(-12, -1)) / 12)
        .withColumn("direction", direction)
        .filter(
            (col("month_start") >= range_start)
            & (baseline >= MIN_BASELINE)
            & direction.isNotNull()
        )
        .withColumnRenamed("crimes", "crime_count")
    )


def compute_category_shares(crimes: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compare each category's share in a district with its overall share for the last 12 months."""
    counts = materialise_if_large(
        filter_recent(crimes, as_of).groupBy("postcode_district", "category").count()
    )
    district_totals = counts.groupBy("postcode_district").agg(
        F.sum("count").alias("district_total")
    )
    category_totals = counts.groupBy("category").agg(
        F.sum("count").alias("category_total")
    )
    district_share = col("count") / col("district_total")
    overall_share = col("category_total") / counts.agg(F.sum("count")).scalar()
    with_category_totals = skew_join(counts, category_totals, ["category"])
    return with_category_totals.join(district_totals, "postcode_district").select(
        "postcode_district",
        "category",
        col("count").alias("crime_count"),
        district_share.alias("district_share"),
        overall_share.alias("overall_share"),
        (district_share / overall_share).alias("concentration"),
    )
