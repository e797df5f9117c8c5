"""Distance-based clustering and spatial thinning of points.

Both operators use grid cells small enough that any two points in a cell are within the distance
threshold. Each cell is then treated as one node, which avoids pairwise comparisons within it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from streetledger.functions import geo
from streetledger.operators.frames import union_all
from streetledger.operators.graph import connected_components
from streetledger.operators.grid import Grid
from streetledger.operators.radius import (
    as_centres,
    as_points,
    radius_anti_join,
    radius_join,
)
from streetledger.operators.skew import skew_join
from streetledger.runtime.scratch import materialise


def cluster_by_distance(points: DataFrame, link_m: float) -> DataFrame:
    """Add a single-linkage `cluster` id, shared by points connected by hops of at most `link_m`."""
    grid = Grid.with_diameter(link_m)
    indexed_points = materialise(points.withColumn("cell", grid.cell()))
    positions = indexed_points.select(*geo.POINT_COLUMNS, "cell")

    centres = as_centres(positions).withColumnRenamed("cell", "home")
    neighbour_cells = grid.cover(centres, link_m).filter(col("cell") > col("home"))
    bounding_boxes = positions.groupBy("cell").agg(geo.bounding_box())
    is_near_box = geo.distance_to_box() <= link_m
    candidates = skew_join(
        neighbour_cells.select(*geo.CENTRE_COLUMNS, "home", "cell"),
        bounding_boxes,
        ["cell"],
        "left_semi",
        is_near_box,
    )
    # A semi-join stops at the first point within range, which is enough to link two cells.
    linked = skew_join(
        candidates,
        positions,
        ["cell"],
        "left_semi",
        geo.distance_from_centre() <= link_m,
    )

    edges = linked.select("home", "cell").toDF("a", "b")
    components = connected_components(edges, region=Grid.block(col("a")))
    labelled = skew_join(
        indexed_points, components.toDF("cell", "cluster"), ["cell"], "left"
    )
    return labelled.withColumn("cluster", coalesce("cluster", "cell")).drop("cell")


def select_spaced_points(points: DataFrame, spacing_m: float) -> DataFrame:
    """Select input positions more than `spacing_m` apart that cover all points within that radius.

    Each iteration takes one uncovered candidate per cell, selects the candidates that rank first
    among those within range, and removes the points they cover. Ranks are hashes of the position,
    so the result is deterministic and a steady fraction of the cells is resolved per iteration.
    """
    cell = Grid.with_diameter(spacing_m).cell()
    top_ranked = F.min(struct(xxhash64(*geo.POINT_COLUMNS), *geo.POINT_COLUMNS)).alias(
        "best"
    )
    uncovered = points.select(*geo.POINT_COLUMNS)
    selected_dfs = [uncovered.limit(0)]
    while not uncovered.isEmpty():
        candidates = (
            uncovered.groupBy(cell)
            .agg(top_ranked)
            .select("best.latitude", "best.longitude")
        )
        new_centres = materialise(
            radius_join(candidates, as_centres(candidates), spacing_m)
            .groupBy(*geo.CENTRE_COLUMNS)
            .agg(top_ranked)
            .filter("best.latitude = centre_lat AND best.longitude = centre_lng")
            .select(*geo.CENTRE_COLUMNS)
        )
        selected_dfs.append(as_points(new_centres))
        uncovered = materialise(radius_anti_join(uncovered, new_centres, spacing_m))
    return union_all(selected_dfs)
