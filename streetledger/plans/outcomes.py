"""Case outcome summaries and outcome change history across loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from streetledger.defaults import UNKNOWN_DATE
from streetledger.functions.dates import month_index, month_start
from streetledger.functions.lineage import has_persistent_id
from streetledger.operators.intervals import validity_periods
from streetledger.operators.skew import skew_join
from streetledger.plans.duplicates import get_columns_through, deduplicate_incidents
from streetledger.runtime.scratch import materialise


def summarise_outcomes(crimes: DataFrame) -> DataFrame:
    """Count deduplicated incidents per category and outcome, with the average months to outcome."""
    crime_date = col("crime_date")
    months_to_outcome = month_index(month_start(col("outcome_date"))) - month_index(
        crime_date
    )
    valid_duration = when(
        (col("waited") >= 0) & (crime_date != UNKNOWN_DATE), col("waited")
    )
    outcome_counts = materialise(
        deduplicate_incidents(crimes.select(get_columns_through("outcome_date")))
        .withColumn("waited", months_to_outcome)
        .groupBy("category", "outcome_category")
        .agg(
            count("*").alias("incidents"),
            count(valid_duration).alias("timed"),
            avg(valid_duration).alias("avg_months"),
        )
    )
    category_totals = outcome_counts.groupBy("category").agg(
        F.sum("incidents").alias("all_incidents")
    )
    share = (col("incidents") / col("all_incidents")).alias("share")
    return skew_join(outcome_counts, category_totals, ["category"]).select(
        "category", "outcome_category", "incidents", share, "timed", "avg_months"
    )


def build_outcome_history(crimes: DataFrame) -> DataFrame:
    """Build the outcome history per `persistent_id`, with validity periods based on load time."""
    columns = ["persistent_id", "scraped_at", "outcome_category"]
    return validity_periods(
        crimes.filter(has_persistent_id()).select(columns), *columns
    )
