"""Exact search for the nearest or highest-weight point around each centre, without a cross join.

A centre is compared directly with a cell's points only if the cell is sparse. Dense cells use
branch and bound: the bounding box and best point prune centres whose result cannot improve, and the
rest descend into the subcells. The work per centre therefore stays small at any point density.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from streetledger.functions import geo
from streetledger.operators.frames import union_all
from streetledger.operators.grid import Grid
from streetledger.operators.skew import skew_join, fan_out_join
from streetledger.runtime.scratch import materialise, materialise_if_large

# A cell with more points than this is split into SPLIT_FACTOR by SPLIT_FACTOR subcells.
CROWDED_CELL = 256
SPLIT_FACTOR = 4

# Most centres have a point close by, so the first pass searches only this fraction of the radius.
INITIAL_RADIUS_FRACTION = 1 / 8


def nearest_within(
    centres: DataFrame, points: DataFrame, radius_m: float, tiebreak_col: str
) -> DataFrame:
    """Return each distinct centre with its nearest point within `radius_m` and the `distance_m`.

    Ties are broken by the lowest `tiebreak_col`. Centres with no point in range are dropped.
    """

    def find_nearest(query_centres: DataFrame, search_radius_m: float) -> DataFrame:
        best_matches = _min_cost_within(
            query_centres,
            points,
            search_radius_m,
            tiebreak_col,
            cost=lambda distance: distance,
        )
        return best_matches.withColumnRenamed("cost", "distance_m")

    initial_matches = materialise(
        find_nearest(centres, radius_m * INITIAL_RADIUS_FRACTION)
    )
    return initial_matches.unionByName(
        find_nearest(
            centres.join(initial_matches, list(geo.CENTRE_COLUMNS), "left_anti"),
            radius_m,
        )
    )


def max_weight_within(
    centres: DataFrame, points: DataFrame, radius_m: float, weight_col: str
) -> DataFrame:
    """Return each distinct centre with the point within `radius_m` that maximises `weight_col`.

    Ties are broken by the lowest latitude, then longitude.
    """
    ranked = points.withColumn("_rank", -col(weight_col))
    best_matches = _min_cost_within(
        centres, ranked, radius_m, "_rank", cost=lambda distance: lit(0)
    )
    return best_matches.drop("cost", "_rank")


def _min_cost_within(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    rank_col: str,
    cost: Callable[[Column], Column],
) -> DataFrame:
    """Select each centre's point within `radius_m` by lowest `cost`, `rank_col`, then coordinates.

    `cost` must be a non-decreasing function of distance.
    """
    centre_cols = centres.columns
    distance = geo.distance_m(*geo.CENTRE_COLUMNS, "point.latitude", "point.longitude")
    in_radius = distance <= radius_m

    def build_candidate(distance_m: Column) -> Column:
        return struct(cost(distance_m).alias("cost"), "point").alias("offer")

    def find_candidates(centre_cells: DataFrame, cell_points: DataFrame) -> DataFrame:
        pairs = fan_out_join(
            centre_cells, cell_points.select("cell", "point"), ["cell"], in_radius
        )
        return pairs.select(*centre_cols, build_candidate(distance))

    def prune_cells(centre_cells: DataFrame) -> DataFrame:
        """Drop cells that are out of range or whose lower bound exceeds the best known candidate.

        The lower bound is the cell's best point, evaluated at the distance to its bounding box.
        """
        upper_bound = F.min(when(in_radius, build_candidate(distance)))
        lower_bound = build_candidate(geo.distance_to_box())
        return (
            centre_cells.filter(geo.distance_to_box() <= radius_m)
            .withColumn("_in_hand", upper_bound.over(Window.partitionBy(*centre_cols)))
            .filter(col("_in_hand").isNull() | (lower_bound <= col("_in_hand")))
        )

    grid = Grid(radius_m)
    point = struct(
        *dict.fromkeys([rank_col, *geo.POINT_COLUMNS, *points.columns])
    ).alias("point")
    cell_points = points.select(*geo.POINT_COLUMNS, grid.cell().alias("cell"), point)
    centre_cells = grid.cover(centres, radius_m).select(*centre_cols, "cell")
    candidates = []
    while not (dense_cells := _find_dense_cells(cell_points)).isEmpty():
        points_with_box = skew_join(
            cell_points, dense_cells.drop("point"), ["cell"], "left"
        )
        candidates.append(
            find_candidates(centre_cells, points_with_box.filter("box IS NULL"))
        )
        subcell_points = points_with_box.filter("box IS NOT NULL").withColumn(
            "cell", _part(_subcell_index())
        )
        cell_points = materialise(subcell_points.drop("box"))
        cells_to_search = prune_cells(
            skew_join(centre_cells, dense_cells, ["cell"])
        ).select(*centre_cols, "cell")
        centre_cells = (
            materialise(cells_to_search)
            .withColumn(
                "_part", explode(sequence(lit(0), lit(SPLIT_FACTOR * SPLIT_FACTOR - 1)))
            )
            .select(*centre_cols, _part(col("_part")).alias("cell"))
        )
    candidates.append(find_candidates(centre_cells, cell_points))
    best_matches = (
        union_all(candidates).groupBy(*centre_cols).agg(F.min("offer").alias("offer"))
    )
    return best_matches.select(*centre_cols, "offer.cost", "offer.point.*")


def _find_dense_cells(cell_points: DataFrame) -> DataFrame:
    """Return the dense cells that can be split, each with its bounding `box` and best `point`."""
    cell_stats = cell_points.groupBy("cell").agg(
        count("*").alias("size"), geo.bounding_box(), F.min("point").alias("point")
    )
    is_splittable = "box.south < box.north OR box.west < box.east"
    return materialise_if_large(
        cell_stats.filter(col("size") > CROWDED_CELL).filter(is_splittable).drop("size")
    )


def _subcell_index() -> Column:
    """Return the index of a point's subcell within its cell's bounding box.

    Points on opposite sides always fall in different subcells, so splitting terminates.
    """

    def axis_index_sql(value: str, low: str, high: str) -> str:
        return f"least(floor(try_divide({value} - {low}, {high} - {low}) * {SPLIT_FACTOR}), {SPLIT_FACTOR - 1})"

    row = axis_index_sql("latitude", "box.south", "box.north")
    column = axis_index_sql("longitude", "box.west", "box.east")
    return expr(f"int({row} * {SPLIT_FACTOR} + {column})")


def _part(subcell_index: Column) -> Column:
    """Return the ID of a subcell of the row's cell. A hash collision only merges two subcells."""
    return xxhash64("cell", subcell_index)
