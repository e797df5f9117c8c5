"""Shuffle a corpus into training shards with a two-pass external shuffle.

Assigning rows to buckets uniformly at random, shuffling each bucket uniformly and concatenating
the buckets yields a uniform random permutation (Rao, 1961; Sandelius, 1962). The texts cross the
network once, and no global sort is needed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from streetledger.llm.buckets import group_by_bucket, assign_buckets
from streetledger.llm.corpus import stored, with_prefix_sums

BUCKET_BYTES = 4 << 20


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each document a `shard` and a `slot`, its contiguous 0-based index in that shard.

    Shard row counts differ by at most one, and the order is deterministic for the same rows and
    `seed`. Every row gets its own slot, including duplicates and rows with a null id or text. A
    text larger than a bucket enlarges its bucket. Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be positive, not {num_shards}")
    bucketed = assign_buckets(docs.drop("shard", "slot"), bucket_bytes, seed)
    block = floor(col("bucket") / math.isqrt(bucketed.count))
    bucket_sizes = bucketed.sizes.withColumn("block", block)
    offsets = stored(with_prefix_sums(bucket_sizes, [], "block", "bucket", "rows"))
    total_rows = offsets.agg(F.sum("rows")).first()[0] or 0
    shard_starts = np.array(
        [-(-shard * total_rows // num_shards) for shard in range(num_shards)]
    )

    def shuffle_bucket(
        key: tuple[pa.Scalar, ...], rows: pa.Table, offset: pa.Table
    ) -> pa.Table:
        # `permutation` is a Fisher-Yates shuffle. Sort by `draw` first to keep it deterministic,
        # because the input row order changes when a task is retried.
        rng = np.random.default_rng([seed % (1 << 64), key[0].as_py()])
        order = rng.permutation(np.argsort(rows["draw"].to_numpy()))
        positions = offset["before"][0].as_py() + np.arange(len(rows))
        shard = np.searchsorted(shard_starts, positions, "right").astype(np.int32) - 1
        slot = positions - shard_starts[shard]
        return pa.table({"row": rows["row"].take(order), "shard": shard, "slot": slot})

    schema = (
        StructType([bucketed.rows.schema["row"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    buckets = group_by_bucket(bucketed.rows).cogroup(group_by_bucket(offsets))
    return buckets.applyInArrow(shuffle_bucket, schema).select("row.*", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the shuffled documents to the new directory `path` and return a DataFrame reading it.

    Each shard is a partition directory of Parquet files, and each file is sorted by `slot`.
    """
    shuffled_df = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sorted_df = shuffled_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(shuffled_df.schema).parquet(path)
