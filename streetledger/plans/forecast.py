"""Monthly crime forecasts per district, used to cover the publication lag.

The model multiplies a per-district level by a seasonal index shared by all districts. Months that
were loaded twice are capped and months that were never loaded are skipped, because these loading
artefacts have no predictive value.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    element_at,
    lag,
    least,
    lit,
    sqrt,
    trunc,
    when,
)

from streetledger.functions.dates import month_index
from streetledger.plans.periods import build_district_time_series
from streetledger.runtime.scratch import materialise

log = logging.getLogger(__name__)

# Exponential decay factor applied to an observation's weight per month of age.
DECAY = 0.8

# Monthly values are capped at the level plus this many Poisson standard deviations.
CAP_DEVIATIONS = 1.5

# A zero count is treated as missing if non-zero months average at least GAP_CRIMES. Two or more
# trailing zeros with a total shortfall of at least STOPPED_CRIMES mean that reporting has stopped.
GAP_CRIMES = 5
STOPPED_CRIMES = 8

# Shrinks the seasonal index towards 1 for calendar months with few crimes.
SEASON_PRIOR = 20


def forecast_district_crimes(
    crimes: DataFrame, train_from: date, forecast_from: date, horizon: int = 3
) -> DataFrame:
    """Return predicted and actual crimes for `horizon` months, training only on earlier months.

    Logs the total absolute error of the model and of a seasonal naive (prior-year) baseline.
    """
    forecast_start = trunc(lit(forecast_from), "month")
    district_window = Window.partitionBy("postcode_district")
    count, age = col("crimes"), col("age")
    series = materialise(
        build_district_time_series(
            crimes, lit(train_from), add_months(forecast_start, horizon - 1)
        )
        .withColumn(
            "age", month_index(forecast_start) - month_index(col("month_start")) - 1
        )
        .withColumn(
            "usual", avg(when((age >= 0) & (count > 0), count)).over(district_window)
        )
        .withColumn(
            "year_earlier",
            lag(count, 12, 0).over(district_window.orderBy("month_start")),
        )
        .filter(col("usual").isNotNull())
    )
    training = series.filter(age >= 0)
    seasonal_index = _seasonal_index(training)
    forecast = materialise(
        series.filter(age < 0)
        .join(_levels(training, seasonal_index), "postcode_district")
        .select(
            "postcode_district",
            "month_start",
            count.alias("actual_crimes"),
            (col("level") * seasonal_index).alias("predicted_crimes"),
            "year_earlier",
        )
    )
    errors = forecast.agg(
        _total_absolute_error("predicted_crimes"), _total_absolute_error("year_earlier")
    ).first()
    log.info("The forecast is off by %.0f crimes, the year before by %.0f", *errors)
    return forecast.drop("year_earlier")


def _total_absolute_error(prediction_column: str) -> Column:
    return coalesce(F.sum(F.abs(col(prediction_column) - col("actual_crimes"))), lit(0))


def _seasonal_index(training: DataFrame) -> Column:
    """Return the seasonal index of a row's calendar month, smoothed with the two adjacent months."""
    count = col("crimes")
    mean_count = col("usual")
    capped_total = F.sum(least(count, 2 * mean_count + 2))
    ratio = (capped_total + SEASON_PRIOR) / (F.sum(mean_count) + SEASON_PRIOR)
    ratios = dict(
        training.filter(count > 0).groupBy(F.month("month_start")).agg(ratio).collect()
    )
    raw = [ratios.get(month, 1.0) for month in range(1, 13)]
    smoothed = [(raw[i - 1] + 2 * raw[i] + raw[(i + 1) % 12]) / 4 for i in range(12)]
    return element_at(lit(smoothed), F.month("month_start"))


def _levels(training: DataFrame, seasonal_index: Column) -> DataFrame:
    """Estimate each district's current seasonally adjusted monthly `level`."""
    district_window = Window.partitionBy("postcode_district")
    count = col("crimes")
    mean_count = col("usual")
    age = col("age")
    reported_age = when(count > 0, age)
    weight = F.pow(lit(DECAY), age)
    adjusted_count = count / seasonal_index
    initial_level = col("rough")
    observations = (
        training.withColumn("oldest", F.max(reported_age).over(district_window))
        .filter((age <= col("oldest")) & ((count > 0) | (mean_count < GAP_CRIMES)))
        .withColumn(
            "rough",
            F.sum(weight * adjusted_count).over(district_window)
            / F.sum(weight).over(district_window),
        )
    )
    capped_count = least(
        adjusted_count, initial_level + CAP_DEVIATIONS * sqrt(initial_level)
    )
    trailing_zero_months = F.min(reported_age)
    reporting_stopped = (trailing_zero_months >= 2) & (
        trailing_zero_months * F.max(mean_count) >= STOPPED_CRIMES
    )
    level = when(reporting_stopped, 0.0).otherwise(
        F.sum(weight * capped_count) / F.sum(weight)
    )
    return observations.groupBy("postcode_district").agg(level.alias("level"))
