"""Jobs that analyse case outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from streetledger.plans import outcomes, unsolved
from streetledger.sources.tables import read_table


def outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise case outcomes and time to outcome by category."""
    return outcomes.summarise_outcomes(read_table(spark, data_dir, "crimes"))


def outcome_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each incident's outcome history from its repeated loads."""
    return outcomes.build_outcome_history(read_table(spark, data_dir, "crimes"))


def unsolved_outcome_model(
    spark: SparkSession, data_dir: str, *, test_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Model the probability that a case closes with no suspect, by district and category."""
    return unsolved.predict_unsolved_probabilities(
        read_table(spark, data_dir, "crimes"), test_from
    )
