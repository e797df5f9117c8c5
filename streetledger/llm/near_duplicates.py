"""Near-duplicate detection with MinHash LSH, verifying candidates on their full shingle sets.

1. Documents with identical shingle sets are deduplicated into one node.
2. The minimum node in each LSH bucket is its *hub*, and every member gets one candidate edge to it.
   Each node therefore adds at most one edge per band, regardless of bucket size.
3. A hub and its members form a *star*, whose full shingle sets are compared in one task. Members
   that do not match the hub are compared with the other members, so a dissimilar hub loses no edges.
4. Large stars are partitioned into *tiles*, with the hub replicated to each. Members left outside
   the star's largest component are then checked against other tiles that could contain a match.

Joins on buckets and hubs are salted. The other joins are many-to-one and each side has its own
shuffle, so adaptive query execution (AQE) can split skewed keys.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from streetledger.llm import arrays
from streetledger.llm.batches import (
    SLICE_BYTES,
    group_offsets,
    iter_row_slices,
    rebatch_by_group,
)
from streetledger.llm.corpus import (
    KEY_TYPE,
    Store,
    document_key,
    map_arrow_batches,
    deduplicate_by_key,
    stored,
    working_tables,
)
from streetledger.llm.minhash import MinHashConfig
from streetledger.llm.texts import to_utf8_bytes
from streetledger.operators.graph import connected_components
from streetledger.operators.skew import skew_join

# Target number of shingles per tile.
TILE_SHINGLES = 1 << 18

_SIGNATURE_SCHEMA = (
    f"key {KEY_TYPE}, doc_id long, n_shingles long, digest binary, buckets array<long>"
)


def near_duplicate_groups(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per document with `key`, `doc_id`, `n_shingles`, `component_id` and `leads`.

    Documents are grouped into connected components of near-duplicates. `component_id` is the minimum
    `doc_id` in the component, and `leads` flags the document with the minimum key. Null texts and
    texts without words match nothing. Documents with null ids are grouped normally, but their ids
    are ignored when choosing `component_id`. Rows with the same id and text get the same result.
    Other columns of `docs` are ignored.
    """
    texts = docs.select(
        document_key(docs).alias("key"), col("doc_id").cast("long"), "text"
    )
    with working_tables(docs.sparkSession) as store:
        signatures = store(
            map_arrow_batches(texts, _compute_signatures, _SIGNATURE_SCHEMA, rule)
        )
        non_empty_docs = signatures.filter("n_shingles > 0")
        distinct_sets = non_empty_docs.groupBy("digest").agg(
            F.min("key").alias("key"),
            F.min("doc_id").alias("doc_id"),
            first("n_shingles").alias("n_shingles"),
            first("buckets").alias("buckets"),
        )
        # Assign node ids in key order so that a component's minimum node holds its first document.
        nodes = store(
            distinct_sets.orderBy("key").withColumn(
                "node", monotonically_increasing_id()
            )
        )
        roots = nodes.selectExpr(
            "node AS component", "doc_id AS component_id", "key AS leader"
        )
        non_root_nodes = _find_components(nodes, texts, rule, store).join(
            roots, "component"
        )
        component_by_digest = nodes.join(non_root_nodes, "node", "left").select(
            "digest",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("leader", "key").alias("leader"),
        )
        doc_columns = ["key", "doc_id", "n_shingles"]
        grouped_docs = (
            non_empty_docs.select(*doc_columns, "digest")
            .join(component_by_digest, "digest")
            .select(
                *doc_columns,
                "component_id",
                (col("key") == col("leader")).alias("leads"),
            )
        )
        empty_docs = signatures.filter("n_shingles = 0").select(
            *doc_columns, "doc_id", lit(True)
        )
        return stored(grouped_docs.union(empty_docs))


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each component, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """
    leaders = near_duplicate_groups(docs, rule).filter("leads").select("key")
    keyed_rows = docs.select(document_key(docs).alias("key"), struct("*").alias("row"))
    return (
        deduplicate_by_key(keyed_rows)
        .join(leaders.distinct(), "key", "left_semi")
        .select("row.*")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, rule: MinHashConfig, store: Store
) -> DataFrame:
    """Return the `component` of each `node`, omitting the root (minimum node) of each component."""
    assignments = _assign_tiles(nodes, store)
    candidate_nodes = nodes.select("key", "node").join(assignments, "node", "left_semi")
    texts = store(
        deduplicate_by_key(texts).join(candidate_nodes, "key").select("node", "text")
    )

    edges = store(
        _find_verified_edges(
            assignments.withColumn("component", col("node")), texts, rule
        )
    )
    components = connected_components(edges)
    multi_tile_members = assignments.filter(
        (col("tiles") > 1) & (col("node") != col("hub"))
    )
    if multi_tile_members.isEmpty():
        return components

    multi_tile_members = store(_with_component(multi_tile_members, components))
    extra_assignments = store(
        _assign_extra_tiles(multi_tile_members, texts, rule, store)
    )
    if extra_assignments.isEmpty():
        return components
    tile_members = multi_tile_members.join(
        extra_assignments.select("hub", "tile").distinct(), ["hub", "tile"]
    )
    extra_edges = store(
        _find_verified_edges(
            extra_assignments.union(tile_members.select(extra_assignments.columns)),
            texts,
            rule,
        )
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(edges.union(extra_edges))


def _assign_tiles(nodes: DataFrame, store: Store) -> DataFrame:
    """Assign each `node` to one `tile` in each of its stars, replicating the `hub` to all `tiles`."""
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("members")
    )
    hubs = store(bucket_stats.filter("members > 1").drop("members"))
    edges = store(skew_join(node_buckets, hubs, ["bucket"]).drop("bucket").distinct())
    num_tiles = least(ceil(F.sum("n_shingles") / TILE_SHINGLES), count("*") - 1)
    large_stars = store(
        edges.groupBy("hub").agg(num_tiles.alias("tiles")).filter("tiles > 1")
    )
    edges_with_tile_count = skew_join(edges, large_stars, ["hub"], "left").fillna(
        1, "tiles"
    )
    hashed_tile = array(pmod(xxhash64("hub", "node"), col("tiles")))
    all_tiles = sequence(lit(0), col("tiles") - 1)
    assigned_tiles = when(col("node") == col("hub"), all_tiles).otherwise(hashed_tile)
    return edges_with_tile_count.withColumn("tile", explode(assigned_tiles))


def _assign_extra_tiles(
    assignments: DataFrame, texts: DataFrame, rule: MinHashConfig, store: Store
) -> DataFrame:
    """Return extra assignments for members of multi-tile stars that may have a match in another tile.

    A member qualifies only if it is outside its star's largest component and enough of its shingles
    occur in the star's other tiles. This prunes texts that only share boilerplate.
    """
    component_stats = assignments.groupBy("hub", "component").agg(
        count("*").alias("count"), F.min("n_shingles").alias("smallest")
    )
    star_stats = component_stats.groupBy("hub").agg(
        max_by("component", struct("count", "component")).alias("bulk"),
        F.min("smallest").alias("smallest"),
        count("*").alias("parts"),
    )
    unresolved = skew_join(
        assignments, store(star_stats.filter("parts > 1").drop("parts")), ["hub"]
    )
    unresolved = store(unresolved.withColumn("apart", col("component") != col("bulk")))
    tile_shingles = map_arrow_batches(
        _colocate_tile_texts(unresolved, texts, "apart"),
        _list_shingles,
        "hub long, shingle long, node long",
        rule,
    )
    unshared_counts = (
        tile_shingles.groupBy("hub", "shingle")
        .agg(count("*").alias("holders"), F.max("node").alias("node"))
        .filter("holders = 1 AND node IS NOT NULL")
        .groupBy("hub", "node")
        .agg(count("*").alias("private"))
    )
    disconnected = (
        unresolved.filter("apart")
        .join(unshared_counts, ["hub", "node"], "left")
        .fillna(0, "private")
    )
    # Upper bound on Jaccard similarity: the best possible match contains all the remaining shingles
    # and is as small as a member of this star can be.
    max_overlap = col("n_shingles") - col("private")
    can_match = 100 * max_overlap >= rule.percent * (
        col("private") + greatest("smallest", max_overlap)
    )
    other_tiles = array_remove(sequence(lit(0), col("tiles") - 1), col("tile"))
    return disconnected.filter(can_match).select(
        "hub", "node", "component", explode(other_tiles).alias("tile")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _colocate_tile_texts(
    assignments: DataFrame, texts: DataFrame, extra_column: str
) -> DataFrame:
    """Join tile assignments to their texts, then repartition and sort so each tile is contiguous."""
    tile_texts = assignments.select("hub", "tile", "node", extra_column).join(
        texts, "node"
    )
    return tile_texts.repartition("hub", "tile").sortWithinPartitions(
        "hub", "tile", "node"
    )


def _find_verified_edges(
    assignments: DataFrame, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    return map_arrow_batches(
        _colocate_tile_texts(assignments, texts, "component"),
        _find_tile_edges,
        "a long, b long",
        rule,
    )


def _compute_signatures(batches, rule: MinHashConfig) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_row_slices(batches):
        shingle_sets = rule.shingle_sets(texts)
        bucket_offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * rule.bands
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": pa.ListArray.from_arrays(
                    bucket_offsets, rule.buckets(shingle_sets).ravel()
                ),
            }
        )


def _find_tile_edges(batches, rule: MinHashConfig) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["hub", "tile"], SLICE_BYTES):
        shingle_sets = rule.shingle_sets(to_utf8_bytes(batch["text"]))
        nodes, components = batch["node"].to_numpy(), batch["component"].to_numpy()
        pairs = [
            (begin + a, begin + b)
            for begin, end in pairwise(group_offsets(batch, ["hub", "tile"]))
            for a, b in rule.links(shingle_sets[begin:end], components[begin:end])
        ]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": nodes[a], "b": nodes[b]})


def _list_shingles(batches, rule: MinHashConfig) -> Iterator[pa.RecordBatch]:
    """Yield each tile's distinct shingles with the first `node` containing each (null unless `apart`)."""
    for batch in rebatch_by_group(batches, ["hub", "tile"], 0):
        shingle_sets = rule.shingle_sets(to_utf8_bytes(batch["text"]))
        shingles, first_indices = np.unique(
            np.concatenate(shingle_sets), return_index=True
        )
        row_indices = arrays.lengths_to_segment_ids([*map(len, shingle_sets)])[
            first_indices
        ]
        hubs, nodes, is_disconnected = (
            batch[name].to_numpy()[row_indices] for name in ("hub", "node", "apart")
        )
        yield pa.record_batch(
            {
                "hub": hubs,
                "shingle": shingles.view(np.int64),
                "node": pa.array(nodes, mask=~is_disconnected),
            }
        )
