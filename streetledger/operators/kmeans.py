"""Deterministic k-means on sparse vectors. Results depend only on the data, not on partitioning.

Vectors and centroids are stored with one row per axis, so dimensionality is unbounded. Every
iteration uses all members and collects only a few aggregates to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_set,
    count_if,
    get,
    least,
    lit,
    log,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from streetledger.functions.numbers import deterministic_sum
from streetledger.operators.skew import skew_join
from streetledger.runtime.scratch import materialise

# A new cluster is seeded from the best of this many sampled candidates, as in greedy k-means++.
SEED_DRAWS = 8

# Stop once another iteration would reduce the sum of squared distances by less than this fraction.
TOLERANCE = 1e-3


def kmeans(features: DataFrame, k: int) -> DataFrame:
    """Assign each `member` a `cluster` from 0 to k - 1, with its `distance` from the centroid.

    `features` has one row per `member` and `axis`, with a `value` between 0 and 1; missing entries
    are 0. Equal vectors share a cluster, and all k are used given at least k distinct vectors.
    """
    features = materialise(features)
    clustered = features.withColumn("cluster", lit(0))
    cluster_ids = range(k)
    while True:
        distances = _compute_centroid_distances(
            clustered, [col("cluster") == cluster_id for cluster_id in cluster_ids]
        )
        assigned_sq_dist = get("gaps", col("cluster"))
        min_sq_dist = array_min("gaps")
        nearest_cluster = (array_position("gaps", min_sq_dist) - 1).cast("int")
        current_cost, next_cost, current_clusters, next_clusters = distances.agg(
            F.sum(assigned_sq_dist),
            F.sum(min_sq_dist),
            collect_set("cluster"),
            collect_set(nearest_cluster),
        ).first()
        if not current_cost or (
            len(current_clusters) == k
            and next_cost >= float(current_cost) * (1 - TOLERANCE)
        ):
            return distances.select(
                "member", "cluster", sqrt(assigned_sq_dist).alias("distance")
            )
        assignments = distances.select(
            "member", nearest_cluster.alias("cluster"), min_sq_dist.alias("gap")
        )
        for empty_cluster in sorted(set(cluster_ids) - set(next_clusters)):
            assignments = _seed_cluster(features, assignments, empty_cluster)
        clustered = features.join(assignments.drop("gap"), "member")


def _seed_cluster(
    features: DataFrame, assignments: DataFrame, cluster_id: int
) -> DataFrame:
    """Seed a cluster with a member far from its centroid, and reassign members closer to the seed."""
    uniform = (pmod(xxhash64("member", lit(cluster_id)), lit(1 << 52)) + 0.5) / (
        1 << 52
    )
    # Taking the smallest exponential sort keys gives a sample weighted by squared distance.
    candidates = assignments.filter("gap > 0").orderBy(
        -log(uniform) / col("gap"), "member"
    )
    seed_filters = [col("member") == row.member for row in candidates.take(SEED_DRAWS)]
    if not seed_filters:
        return assignments
    seed_distances = _compute_centroid_distances(
        features.join(assignments, "member"), seed_filters
    )
    sq_dists = [least("gap", get("gaps", i)) for i in range(len(seed_filters))]
    costs = list(seed_distances.agg(*map(F.sum, sq_dists)).first())
    best_sq_dist = sq_dists[costs.index(min(costs))]
    updated_cluster = when(best_sq_dist < col("gap"), cluster_id).otherwise(
        col("cluster")
    )
    return seed_distances.select(
        "member", updated_cluster.alias("cluster"), best_sq_dist.alias("gap")
    )


def _compute_centroid_distances(
    features: DataFrame, group_filters: Sequence[Column]
) -> DataFrame:
    """Return one row per member, with its squared distances (`gaps`) to each group's centroid.

    An empty group yields null. A member's missing axes add the rest of the centroid's squared norm.
    """
    group_ids = range(len(group_filters))
    value = col("value")
    member_cols = [name for name in features.columns if name not in ("axis", "value")]
    group_sizes = (
        features.select(member_cols)
        .distinct()
        .agg(array(*map(count_if, group_filters)))
        .scalar()
    )
    group_sums = array(
        *[
            deterministic_sum(when(in_group, value).otherwise(0))
            for in_group in group_filters
        ]
    )
    centroids = materialise(
        features.groupBy("axis")
        .agg(group_sums.cast("array<double>").alias("sums"))
        .withColumn("sizes", group_sizes)
        .select(
            "axis",
            zip_with("sums", "sizes", lambda a, b: try_divide(a, b)).alias("means"),
        )
    )
    means = [get("means", group_id) for group_id in group_ids]
    squared_norms = centroids.agg(
        array(*[deterministic_sum(mean * mean) for mean in means])
    ).scalar()
    sparse_terms = [
        deterministic_sum((value - mean) ** 2) - deterministic_sum(mean * mean)
        for mean in means
    ]
    return materialise(
        skew_join(features, centroids, ["axis"])
        .groupBy(member_cols)
        .agg(array(*sparse_terms).alias("present"))
        .withColumn("lengths", squared_norms)
        .select(
            *member_cols,
            zip_with("present", "lengths", lambda a, b: a + b).alias("gaps")
        )
    )
