"""Exact top-k inner-product search with a KD-tree per shard.

Rows are hash-partitioned into shards by row id, so duplicate vectors are spread evenly. Each query
first searches one shard. Its k-th score there becomes a lower bound for all other shards, which
prunes the trees and keeps rows that cannot reach the top k out of the final ranking. Queries are
shuffled in blocks and are never broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from streetledger.llm import arrays
from streetledger.llm.corpus import map_arrow_batches, stored
from streetledger.llm.kd_tree import NO_SCORE, KDTree
from streetledger.operators.frames import shuffle_partitions
from streetledger.operators.ranking import top_n_per_key

# Target sizes (rows times dimensions) of a shard and of a query block.
SHARD_VALUES = 1 << 19
BLOCK_VALUES = 1 << 16

# Two vectors with squared norms below this have an inner product that fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x), so that every score is an exact integer.

    The result is null if a component is null or not finite, or if scores could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < _MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Candidates
    with the query's own id are excluded, and ties go to the smaller `vec_id`. Rows with a null id,
    vector or component are dropped, and shorter vectors are zero-padded. Inputs are not
    deduplicated: each candidate row takes its own rank, and each query row gets its own results.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = _with_row_ids(queries)
    candidates = _with_row_ids(candidates)
    num_candidates, width = candidates.agg(count("*"), F.max(size("vector"))).first()
    width = max(width or 0, 1)
    num_shards = max(1, math.ceil(num_candidates * width / shard_values))
    num_blocks = max(1, math.ceil(queries.count() * width / BLOCK_VALUES))
    shards = stored(_pack_partitions(candidates, num_shards)).withColumnRenamed(
        "part", "shard"
    )
    initial_shard = col("part") % num_shards

    initial_hits = stored(
        _search_query_blocks(
            shards,
            _pack_partitions(queries, num_blocks),
            array(initial_shard),
            width,
            k,
        )
    )
    score_bounds = initial_hits.groupBy("row").agg(
        F.min("score").alias("floor"), count("*").alias("hits")
    )
    bounded_queries = queries.drop("floor").join(
        score_bounds.filter(col("hits") == k), "row", "left"
    )
    other_shards = array_remove(sequence(lit(0), lit(num_shards - 1)), initial_shard)
    other_hits = _search_query_blocks(
        shards, _pack_partitions(bounded_queries, num_blocks), other_shards, width, k
    )

    order = [desc("score"), "vec_id"]
    ranked = top_n_per_key(initial_hits.union(other_hits), ["row"], order, k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_row_ids(vectors: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return stored(
        vectors.filter(is_valid).select(
            col("vec_id").cast("long"),
            col("vector").cast("array<long>"),
            monotonically_increasing_id().alias("row"),
            lit(None).cast("long").alias("floor"),
        )
    )


def _pack_partitions(vectors: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition rows evenly and collect each partition into one row with a `members` array."""
    partition_id = pmod(xxhash64("row"), lit(num_partitions)).cast("int").alias("part")
    members = collect_list(struct("row", "vec_id", "vector", "floor"))
    return vectors.groupBy(partition_id).agg(members.alias("members"))


def _search_query_blocks(
    shards: DataFrame, query_blocks: DataFrame, shard_ids: Column, width: int, k: int
) -> DataFrame:
    """Search each query block's `shard_ids`, sorting each shard's candidates before its queries."""
    routed_queries = query_blocks.select(
        explode(shard_ids).alias("shard"), "members", lit(1).alias("asks")
    )
    combined = shards.withColumn("asks", lit(0)).unionByName(routed_queries)
    # Set the partition count explicitly, as the search costs far more than the data size suggests.
    partitioned = combined.repartition(shuffle_partitions(shards.sparkSession), "shard")
    schema = "row long, query_id long, vec_id long, score long"
    return map_arrow_batches(
        partitioned.sortWithinPartitions("shard", "asks"),
        _search_shards,
        schema,
        width,
        k,
    )


def _search_shards(batches, width: int, k: int) -> Iterator[pa.RecordBatch]:
    indexed_shard, tree = None, None
    for batch in batches:
        for shard, members, is_query in zip(*batch.columns, strict=True):
            row_ids, vec_ids, vectors, min_scores = members.values.flatten()
            vec_ids = vec_ids.to_numpy()
            vectors = _to_matrix(vectors, width)
            if not is_query.as_py():
                indexed_shard = shard.as_py()
                tree = KDTree(vec_ids, vectors)
            elif indexed_shard == shard.as_py():
                scores, hit_ids = tree.search(
                    vec_ids, vectors, k, min_scores.fill_null(NO_SCORE).to_numpy()
                )
                query_indices, hit_indices = np.nonzero(scores > NO_SCORE)
                yield pa.record_batch(
                    {
                        "row": row_ids.take(query_indices),
                        "query_id": vec_ids[query_indices],
                        "vec_id": hit_ids[query_indices, hit_indices],
                        "score": scores[query_indices, hit_indices],
                    }
                )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `width`.

    Truncation is safe because components past `width` would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max())), np.int64)
    matrix[arrays.lengths_to_segment_ids(lengths), arrays.concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]
