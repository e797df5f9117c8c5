"""Latest-row, top-N and cumulative operators that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, shiftright, struct

# Running totals are computed in blocks of at most 2 ** BLOCK_BITS distinct values.
BLOCK_BITS = 20


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by `order_by`, then by the other columns, with nulls lowest.

    Rows are partially aggregated before the shuffle. `aggregates` are computed over the whole group
    and appended as columns.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    aggregate_cols = max_rows.columns[len(keys) + 1 :]
    return max_rows.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns],
        *aggregate_cols,
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def cumulative_value_counts(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute cumulative row counts per `key` for each distinct integer in `value_col`.

    `equal` counts the rows with that value, `below` those with a smaller one and `group_size` all.
    Exact ranks and quantiles can be derived from these. Blocks of adjacent values are summed
    separately, so the per-key window processes only one row per block.
    """
    value_counts = (
        df.groupBy(key, value_col)
        .agg(count("*").alias("equal"))
        .withColumn("_block", shiftright(value_col, BLOCK_BITS))
    )
    key_window = Window.partitionBy(key)
    block_offsets = (
        value_counts.groupBy(key, "_block")
        .agg(F.sum("equal").alias("_rows"))
        .select(
            key,
            "_block",
            (F.sum("_rows").over(key_window.orderBy("_block")) - col("_rows")).alias(
                "_earlier"
            ),
            F.sum("_rows").over(key_window).alias("group_size"),
        )
    )
    running_count = F.sum("equal").over(
        Window.partitionBy(key, "_block").orderBy(value_col)
    )
    count_below = col("_earlier") + running_count - col("equal")
    return value_counts.join(block_offsets, [key, "_block"]).select(
        key, value_col, "equal", count_below.alias("below"), "group_size"
    )


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return an integer column's exact `median` per key: the mean of the middle one or two values."""
    midpoint = col("group_size") / 2
    is_middle = (col("below") <= midpoint) & (col("below") + col("equal") >= midpoint)
    cumulative_counts = cumulative_value_counts(df, key, value_col)
    return (
        cumulative_counts.filter(is_middle)
        .groupBy(key)
        .agg(avg(value_col).alias("median"))
    )
