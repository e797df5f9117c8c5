"""Logging of rejected input records."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

log = logging.getLogger(__name__)


def report_problems(
    df: DataFrame, subject: str, problem: Column, key: str
) -> dict[str, int]:
    """Log one warning per problem type with a count and an example `key`, and return the counts.

    `problem` is null for valid rows and one of a few fixed labels otherwise.
    """
    problem_stats = (
        df.select(problem.alias("problem"), key)
        .filter(col("problem").isNotNull())
        .groupBy("problem")
        .agg(F.count("*"), F.min(key))
        .collect()
    )
    for problem_type, count, example in sorted(problem_stats):
        log.warning(
            "%s: %d %s, such as %s %s", subject, count, problem_type, key, example
        )
    return {problem_type: count for problem_type, count, _ in problem_stats}
