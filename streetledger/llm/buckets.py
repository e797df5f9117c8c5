"""Randomly partition documents into buckets that each fit in a task's memory."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from streetledger.llm.corpus import stored
from streetledger.operators.frames import shuffle_partitions

# Per-row memory overhead, excluding the text.
ROW_BYTES = 64


@dataclass(frozen=True)
class BucketedDocuments:
    """Documents partitioned into `count` buckets.

    `rows` holds each document as the struct `row`, with its seeded hash `draw` and its `bucket`.
    `sizes` holds the row count (`rows`) of each non-empty `bucket`.
    """

    count: int
    rows: DataFrame
    sizes: DataFrame


def assign_buckets(docs: DataFrame, bucket_bytes: int, seed: int) -> BucketedDocuments:
    """Distribute documents uniformly across buckets of about `bucket_bytes`.

    `draw` is a seeded hash of id and text, so it is independent of the input partitioning. Row
    positions salt the hash only when duplicates of a single row would overflow a bucket.
    """
    if bucket_bytes < 1:
        raise ValueError(f"bucket_bytes must be positive, not {bucket_bytes}")
    row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    hashed_docs = docs.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        row_size.alias("bytes"),
    )
    hashes = stored(hashed_docs.select("draw", "bytes"))
    bytes_by_hash = hashes.groupBy("draw").agg(
        F.sum("bytes").alias("bytes"), F.max("bytes").alias("one")
    )
    total_bytes, max_duplicate_bytes = bytes_by_hash.agg(
        F.sum("bytes"), F.max(col("bytes") - col("one"))
    ).first()
    if (max_duplicate_bytes or 0) > bucket_bytes:
        # Row positions may change when a task is retried, so materialise the salted hashes.
        salted_hash = xxhash64("draw", monotonically_increasing_id())
        hashed_docs = hashes = stored(hashed_docs.withColumn("draw", salted_hash))
    num_buckets = math.ceil((total_bytes or 1) / bucket_bytes)
    bucket = pmod("draw", lit(num_buckets)).cast("int").alias("bucket")
    bucket_sizes = hashes.groupBy(bucket).agg(F.count("*").alias("rows"))
    return BucketedDocuments(
        num_buckets, hashed_docs.select("row", "draw", bucket), bucket_sizes
    )


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by `bucket`, assigning buckets to partitions round-robin for less skew than hashing."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "bucket").groupBy(
        "bucket"
    )
