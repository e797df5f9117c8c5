"""Graph operators that run a logarithmic number of iterations and materialise each one."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from streetledger.operators.frames import union_all
from streetledger.operators.skew import skew_join
from streetledger.runtime.scratch import materialise

# A task contracts this many Arrow batches of edges at a time, which bounds its memory use.
BATCHES_PER_CHUNK = 100
EDGES_PER_REGION = 500_000


def find_roots(links: DataFrame) -> DataFrame:
    """Find the root of each `node` by pointer jumping. A root is a node that is its own `target`.

    Returns `node`, its `root` and the number of `steps` to it. There must be no other cycles. Each
    iteration doubles the distance covered, and resolved nodes are not materialised again.
    """
    is_root = col("node") == col("target")
    current = materialise(
        links.select(
            "node",
            "target",
            (~is_root).cast("int").alias("steps"),
            is_root.alias("done"),
        )
    )
    resolved_dfs = []
    while not (unresolved := current.filter(~col("done"))).isEmpty():
        next_hops = union_all([*resolved_dfs, current]).toDF(
            "target", "next", "further", "done"
        )
        resolved_dfs.append(current.filter("done"))
        current = materialise(
            skew_join(unresolved.drop("done"), next_hops, ["target"]).select(
                "node",
                col("next").alias("target"),
                (col("steps") + col("further")).alias("steps"),
                "done",
            )
        )
    return union_all([*resolved_dfs, current]).select(
        "node", col("target").alias("root"), "steps"
    )


def connected_components(edges: DataFrame, region: Column | None = None) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to the minimum node of its `component`.

    Node ids are 64-bit integers, and each component's minimum node is omitted from the result.
    Tasks first contract the edges of each `region`, an expression on `a` that groups nodes likely
    to be connected. By default, edges are counted and hash-partitioned into task-sized regions.
    Components that span regions are merged by the alternating large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    if region is None:
        num_regions = 1 + edges.count() // EDGES_PER_REGION
        links = _contract_local_components(
            edges.repartition(pmod(xxhash64("a", "b"), lit(num_regions)))
        )
    else:
        region_edges = edges.select("a", "b").distinct().withColumn("region", region)
        partitioned = region_edges.hint("rebalance", "region").sortWithinPartitions(
            "region", "a", "b"
        )
        links = _contract_local_components(partitioned).distinct()
    links = materialise(links)
    while not _is_star_forest(links):
        links = materialise(_small_star(_large_star(links)))
    return links.withColumnRenamed("parent", "component")


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Replace each chunk of edges with links from each node to its local component's minimum."""

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            endpoints = [batch[column].to_numpy() for column in "ab" for batch in chunk]
            nodes, node_indices = np.unique(
                np.concatenate(endpoints), return_inverse=True
            )
            a, b = np.split(node_indices, 2)
            roots = np.arange(len(nodes))
            while (roots[a] != roots[b]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[a], roots[b]),
                    np.minimum(roots[a], roots[b]),
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            has_parent = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
            )

    return edges.select("a", "b").mapInArrow(contract_chunks, "node long, parent long")


def _least_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its parent's minimum parent, if there is one."""
    grandparents = _least_parents(links).withColumnRenamed("node", "parent")
    joined = skew_join(links, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and each of its other parents, to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = skew_join(links, _least_parents(links), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints = links.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    is_non_leaf_child = (F.min("is_parent") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
