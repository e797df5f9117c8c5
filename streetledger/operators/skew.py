"""Equi-joins that use salting to keep partitions balanced when join keys are skewed.

Adaptive query execution only splits a partition that is large in bytes and feeds a join directly. It
misses a hot key when the other side comes from an aggregation, or when the key is small but fans out.
Here a hot key's rows are spread over several salt values, and the other side is replicated for each.
Detecting hot keys rereads the key columns, so pass scans or materialised DataFrames.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from streetledger.operators.frames import literal_rows, shuffle_partitions
from streetledger.runtime.scratch import is_small

# Keys are counted in hash buckets, so at most MAX_SLICES * BUCKETS_PER_SLICE rows are collected.
MAX_SLICES = 4096
BUCKETS_PER_SLICE = 16

# Fewer rows than this do not justify the overhead of a separate task.
MIN_SLICE_ROWS = 10_000

# Testing this many pairs costs about as much as shuffling one row.
PAIRS_PER_ROW = 10

# Tiles (left and right salt pairs) are hash-partitioned, so each task needs several to balance load.
TILES_PER_SHARE = 4

_SKEWED_BUCKETS_SCHEMA = StructType().add("_bucket", "long").add("_slices", "integer")


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, with `lookup` on `keys` and an optional `condition`.

    `how` is inner, left, left_semi or left_anti. The sides must share only the join keys, with equal
    types. Spark broadcasts a `lookup` within its threshold, so only a larger one needs salting.
    """
    if (
        not is_small(df)
        and not is_small(lookup)
        and (hot := _find_skewed_buckets(df, keys))
    ):
        df, lookup = _add_salt(df, lookup, keys, hot, "_salt")
        keys = [*keys, "_salt"]
    return _join(df, lookup, keys, how, condition).drop("_salt")


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Perform a many-to-many inner join in which either side may have hot keys.

    Spark plans partitions and broadcasts by input size, which underestimates exploded rows that then
    fan out. So neither side is ever broadcast, small partitions are not coalesced, and skew is
    measured by a key's number of row pairs, regardless of its size in bytes.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    left_hot, right_hot = _find_skewed_join_buckets(left, right, keys)
    if not (left_hot or right_hot) and is_small(left) and is_small(right):
        num_partitions = min(
            num_partitions, left.sparkSession.sparkContext.defaultParallelism
        )
    salt_cols = []
    if left_hot:
        left, right = _add_salt(left, right, keys, left_hot, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot:
        right, left = _add_salt(right, left, keys, right_hot, "_right_salt")
        salt_cols.append("_right_salt")
    keys = [*keys, *salt_cols]
    left, right = (side.repartition(num_partitions, *keys) for side in (left, right))
    return _join(left, right.hint("merge"), keys, "inner", condition).drop(*salt_cols)


def _find_skewed_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the salt count for each key bucket that exceeds the target number of rows per task.

    At most MAX_SLICES buckets can exceed that target.
    """
    bucket_sizes = dict(df.groupBy(_bucket(df, keys)).count().collect())
    target_size = max(MIN_SLICE_ROWS, sum(bucket_sizes.values()) / _slice_count(df))
    return {
        bucket: math.ceil(size / target_size)
        for bucket, size in bucket_sizes.items()
        if size > target_size
    }


def _find_skewed_join_buckets(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each side's salt counts for key buckets that exceed the target join cost per task.

    The row pairs of such a bucket are split into nearly square tiles to minimise replication.
    """
    left_count = col("_left")
    right_count = col("_right")
    bucket_stats = (
        left.select(*keys, lit(True).alias("_is_left"))
        .union(right.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(
            count_if("_is_left").alias("_left"),
            count_if(~col("_is_left")).alias("_right"),
        )
        .groupBy(_bucket(left, keys))
        .agg(
            F.sum(left_count / PAIRS_PER_ROW * right_count + left_count + right_count),
            F.sum(left_count),
            F.sum(right_count),
        )
        .collect()
    )
    target_cost = max(
        MIN_SLICE_ROWS, sum(row[1] for row in bucket_stats) / _slice_count(left)
    )
    left_salt_counts, right_salt_counts = {}, {}
    for bucket, cost, left_rows, right_rows in bucket_stats:
        num_tiles = (
            math.ceil(TILES_PER_SHARE * cost / target_cost) if cost > target_cost else 1
        )
        ideal_left_salts = round(
            math.sqrt(num_tiles * (left_rows + 1) / (right_rows + 1))
        )
        left_salt_counts[bucket] = min(max(ideal_left_salts, 1), num_tiles)
        right_salt_counts[bucket] = math.ceil(num_tiles / left_salt_counts[bucket])
    return tuple(
        {bucket: n for bucket, n in side.items() if n > 1}
        for side in (left_salt_counts, right_salt_counts)
    )


def _slice_count(df: DataFrame) -> int:
    return min(2 * shuffle_partitions(df.sparkSession), MAX_SLICES)


def _bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_slice_count(df) * BUCKETS_PER_SLICE))


def _add_salt(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: Mapping[int, int],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `name` to `df`, and replicate each row of `other` for its key's salts."""
    salt_counts = broadcast(
        literal_rows(df.sparkSession, hot.items(), _SKEWED_BUCKETS_SCHEMA)
    )
    bucket = _bucket(df, keys)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_counts = side.withColumn("_bucket", bucket).join(
            salt_counts, "_bucket", "left"
        )
        return with_counts.fillna(1, "_slices").select(*side.columns, salt.alias(name))

    # The salt is deterministic across task retries, and the partition ID spreads duplicate rows.
    row_salt = pmod(F.hash(spark_partition_id(), *df.columns), col("_slices"))
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    return with_salt(df, row_salt), with_salt(other, all_salts)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(
            f"`{key}` = `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
