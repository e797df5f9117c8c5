"""A model of the probability that a case is closed with no suspect.

Each category has a base rate, and each district adds one log-odds offset to all categories. Both
are shrunk towards the overall rate for small samples, and both are fitted from counts alone.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit

from streetledger.operators.skew import skew_join
from streetledger.runtime.scratch import materialise

log = logging.getLogger(__name__)

# Outcome values for open cases and for cases closed as unsolved.
OPEN_OUTCOME = "Still under review"
UNSOLVED_OUTCOME = "No suspect found"

# Pseudo-count used to smooth each category's rate towards the overall rate.
CATEGORY_PRIOR_CASES = 4

# Prior variance of the district log-odds offsets.
DISTRICT_VARIANCE = 0.5


def predict_unsolved_probabilities(crimes: DataFrame, test_from: date) -> DataFrame:
    """Return test case counts and the predicted unsolved probability per district and category.

    Train on cases before `test_from`, and log the test MSE against an overall-rate baseline.
    """
    outcome = col("outcome_category")
    is_test = col("crime_date") >= test_from
    is_unsolved = outcome == UNSOLVED_OUTCOME
    counts = materialise(
        crimes.filter(outcome != OPEN_OUTCOME)
        .groupBy("postcode_district", "category")
        .agg(
            count_if(~is_test).alias("seen"),
            count_if(~is_test & is_unsolved).alias("seen_unsolved"),
            count_if(is_test).alias("cases"),
            count_if(is_test & is_unsolved).alias("unsolved"),
        )
    )
    overall_rate = counts.agg(_smoothed_rate(0.5, 2)).first()[0] or 0.5
    category_rates = counts.groupBy("category").agg(
        _smoothed_rate(overall_rate, CATEGORY_PRIOR_CASES).alias("rate")
    )
    counts_with_rates = skew_join(counts, category_rates, ["category"])

    # Take one Newton step on the penalised logistic likelihood, starting from a zero offset.
    rate, train_cases = col("rate"), col("seen")
    gradient = F.sum(col("seen_unsolved") - train_cases * rate)
    neg_hessian = F.sum(train_cases * rate * (1 - rate)) + 1 / DISTRICT_VARIANCE
    offsets = counts_with_rates.groupBy("postcode_district").agg(
        (gradient / neg_hessian).alias("shift")
    )
    probability = rate / (rate + (1 - rate) * exp(-col("shift")))
    predictions = materialise(
        counts_with_rates.filter("cases > 0")
        .join(offsets, "postcode_district")
        .select(
            "postcode_district",
            "category",
            "cases",
            "unsolved",
            probability.alias("probability"),
        )
    )
    errors = predictions.agg(
        _mean_squared_error(col("probability")), _mean_squared_error(lit(overall_rate))
    )
    log.info("The mean squared error is %s, against %s for a constant", *errors.first())
    return predictions


def _smoothed_rate(prior_rate: float, prior_cases: float) -> Column:
    return (F.sum("seen_unsolved") + prior_rate * prior_cases) / (
        F.sum("seen") + prior_cases
    )


def _mean_squared_error(probability: Column) -> Column:
    cases = col("cases")
    unsolved = col("unsolved")
    return F.sum(
        unsolved * (1 - probability) ** 2 + (cases - unsolved) * probability**2
    ) / F.sum(cases)
