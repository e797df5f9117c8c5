"""Reproducible random sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from streetledger.operators.ranking import top_n_per_key
from streetledger.runtime.scratch import materialise_if_large


def sample_per_group(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` rows per key, uniformly and without replacement.

    Adds a 1-based `sample_no` and the `group_size`. The sample depends only on row values and the
    seed, not on row order. Each row gets an exponentially distributed sort key and the smallest are
    selected. Duplicate rows are counted first, and only their smallest sort keys are generated.
    """
    row_counts = materialise_if_large(
        df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    copy_count = col("_copies")

    def exponential_spacing(copy_number: Column) -> Column:
        """Return the increment from the previous duplicate's sort key to this one's."""
        uniform = (
            shiftrightunsigned(xxhash64("_identity", copy_number), 12) + 0.5
        ) / 2.0**52
        return -log(uniform) / (copy_count - copy_number + 1)

    sort_key = aggregate(
        sequence(lit(1), "_turn"), lit(0.0), lambda acc, n: acc + exponential_spacing(n)
    )
    candidates = (
        row_counts.withColumn("_identity", xxhash64(lit(seed), *df.columns))
        .withColumn(
            "_turn", explode(sequence(lit(1), least(copy_count, lit(sample_size))))
        )
        .select(*df.columns, sort_key.alias("_wait"))
    )
    sampled = top_n_per_key(
        candidates, [key], ["_wait", *df.columns], sample_size, "sample_no"
    ).drop("_wait")
    return sampled.join(
        row_counts.groupBy(key).agg(F.sum(copy_count).alias("group_size")), key
    )
