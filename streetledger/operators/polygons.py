"""Point-in-polygon joins that treat latitude and longitude as planar coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    size,
    struct,
)

from streetledger.functions import geo
from streetledger.operators.frames import distinct_levels, with_computed
from streetledger.operators.skew import skew_join, fan_out_join
from streetledger.runtime.scratch import materialise_if_large

# A polygon is indexed at the finest grid level at which it spans at most LEVEL_FACTOR cells.
FINEST_CELL_DEGREES = 2.0**-8
LEVEL_FACTOR = 4

# Edges are indexed by latitude strip, so a point is tested only against those in its own strip.
VERTICES_PER_STRIP = 4
MAX_STRIPS = 256


def polygon_join(points: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    """Join each polygon to the coordinates in `points` that it contains, dropping its `ring`.

    `points` must have distinct, valid coordinates. `polygons` have a unique `key` and a `ring`, an
    implicitly closed array of (lat, lng). Uses ray casting: a point is inside if an odd number of
    edges cross its latitude strictly east of it. Edges include only their southern endpoint, so
    adjacent polygons never share a point.
    """
    attribute_cols = [name for name in polygons.columns if name != "ring"]
    bounded_polygons = _with_bounds_and_strips(polygons)
    box_matches = _points_in_boxes(
        points.select(*geo.POINT_COLUMNS), bounded_polygons.drop("ring")
    )
    candidates = materialise_if_large(
        box_matches.select(
            *attribute_cols, *geo.POINT_COLUMNS, _strip_index("latitude").alias("strip")
        )
    )
    lng_offset = "try_divide((latitude - e.low.lat) * (e.high.lng - e.low.lng), e.high.lat - e.low.lat)"
    crosses_ray = f"e.low.lat <= latitude AND latitude < e.high.lat AND e.low.lng + {lng_offset} > longitude"
    edges = collect_list(struct("low", "high")).alias("edges")
    edges_by_strip = (
        _explode_edges(bounded_polygons, key).groupBy(key, "strip").agg(edges)
    )
    is_inside = expr(f"size(filter(edges, e -> {crosses_ray})) % 2 = 1")
    matches = skew_join(candidates, edges_by_strip, [key, "strip"], condition=is_inside)
    return matches.select(*attribute_cols, *geo.POINT_COLUMNS)


def _with_bounds_and_strips(polygons: DataFrame) -> DataFrame:
    """Add each ring's bounding box, clamped to valid coordinates, and its number of strips."""
    lats, lngs = col("ring.lat"), col("ring.lng")
    return with_computed(
        polygons,
        south=greatest(array_min(lats), lit(-90.0)),
        north=least(array_max(lats), lit(90.0)),
        west=greatest(array_min(lngs), lit(-180.0)),
        east=least(array_max(lngs), lit(180.0)),
        strips=least(ceil(size("ring") / VERTICES_PER_STRIP), lit(MAX_STRIPS)),
    ).filter("south <= north AND west <= east")


def _points_in_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    def cell_index(coordinate_col: str) -> Column:
        cell_size = FINEST_CELL_DEGREES * F.pow(lit(LEVEL_FACTOR), "level")
        return floor(col(coordinate_col) / cell_size)

    extent = expr("greatest(north - south, east - west)") / (
        FINEST_CELL_DEGREES * LEVEL_FACTOR
    )
    level = ceil(log(float(LEVEL_FACTOR), greatest(extent, lit(1.0)))).cast("int")
    boxes = boxes.withColumn("level", level)
    box_cells = boxes.withColumn(
        "y", explode(sequence(cell_index("south"), cell_index("north")))
    ).withColumn("x", explode(sequence(cell_index("west"), cell_index("east"))))
    point_cells = points.withColumn(
        "level", explode(distinct_levels(boxes, "level"))
    ).withColumns({"y": cell_index("latitude"), "x": cell_index("longitude")})
    in_box = expr(
        "latitude BETWEEN south AND north AND longitude BETWEEN west AND east"
    )
    return fan_out_join(point_cells, box_cells, ["x", "y", "level"], in_box)


def _explode_edges(polygons: DataFrame, key: str) -> DataFrame:
    """Return each non-horizontal edge's `low` and `high` endpoints, once per strip it spans."""
    next_vertices = concat(F.slice("ring", 2, size("ring")), F.slice("ring", 1, 1))
    endpoints = arrays_zip(col("ring").alias("start"), next_vertices.alias("end"))
    strips = sequence(_strip_index("low.lat"), _strip_index("high.lat"))
    return (
        polygons.select(
            key, "south", "north", "strips", inline(endpoints).alias("start", "end")
        )
        .filter(col("start.lat") != col("end.lat"))
        .withColumns({"low": least("start", "end"), "high": greatest("start", "end")})
        .select(key, "low", "high", explode(strips).alias("strip"))
    )


def _strip_index(lat_col: str) -> Column:
    normalised_lat = (
        f"try_divide(least(greatest({lat_col}, south), north) - south, north - south)"
    )
    return expr(f"coalesce(floor({normalised_lat} * strips), 0)")
