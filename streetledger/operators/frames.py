"""Helpers for building, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetledger.runtime.scratch import estimate_size_bytes, is_small

# The typical size of a Parquet row group, the smallest unit that a task can scan.
ROW_GROUP_BYTES = 128 << 20


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new, expensive columns so that each is evaluated only once per row.

    Spark inlines a column's expression into every downstream filter that references it, which can
    repeat a parse many times. It cannot push those filters through a generator.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def repartition_for_parsing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that is expensive to parse but may have fewer row groups than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) >= num_cores * ROW_GROUP_BYTES
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores, *keys)


def rebalance_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Redistribute `df` for a write partitioned by `partition_cols`.

    Rebalancing splits a large output partition across tasks and gives a small one a single file.
    For a small write, though, it would leave all files to one task, and opening them dominates the
    cost. Small inputs are therefore repartitioned instead, unless already in a single partition.
    """
    if not is_small(df):
        return df.hint("rebalance", *partition_cols)
    if df._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions() == 1:
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without Python workers."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def distinct_levels(df: DataFrame, column: str) -> Column:
    """Return the distinct values of a size-class column as a sorted array literal.

    Size classes are logarithmic, so there are few enough to collect to the driver.
    """
    levels = sorted(row[0] for row in df.select(column).distinct().collect())
    return lit(levels).cast("array<int>")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
