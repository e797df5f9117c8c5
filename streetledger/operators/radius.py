"""Radius filters and joins between points and a single centre or a DataFrame of centres.

Points have `latitude` and `longitude`, centres `centre_lat` and `centre_lng`. Radii are inclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, inline, struct

from streetledger.functions import geo
from streetledger.operators.frames import distinct_levels
from streetledger.operators.grid import Grid
from streetledger.operators.skew import skew_join, fan_out_join
from streetledger.runtime.scratch import materialise_if_large

# Mixed radii use a multi-level grid. Each circle takes the finest level at which its radius spans at
# most MAX_RADIUS_CELLS cells. Points are replicated for every level in use, so levels are kept few.
FINEST_CELL_M = 1000
LEVEL_FACTOR = 32
MAX_RADIUS_CELLS = 20


def as_centres(points: DataFrame) -> DataFrame:
    """Rename point coordinate columns to their centre equivalents."""
    return points.withColumnsRenamed(
        dict(zip(geo.POINT_COLUMNS, geo.CENTRE_COLUMNS, strict=True))
    )


def as_points(centres: DataFrame) -> DataFrame:
    """Rename centre coordinate columns to their point equivalents."""
    return centres.withColumnsRenamed(
        dict(zip(geo.CENTRE_COLUMNS, geo.POINT_COLUMNS, strict=True))
    )


def bundle_by_position(df: DataFrame) -> DataFrame:
    """Group by position, collecting the other columns into the array `bundle`.

    Assumes few rows per position. Joining in this form tests each circle and point pair once.
    `explode_bundles` restores the rows.
    """
    other_cols = [name for name in df.columns if name not in geo.POINT_COLUMNS]
    return df.groupBy(*geo.POINT_COLUMNS).agg(
        collect_list(struct(*other_cols)).alias("bundle")
    )


def explode_bundles(pairs: DataFrame) -> DataFrame:
    """Explode each `bundle` into one row per entry."""
    return pairs.select("*", inline("bundle")).drop("bundle")


def within_radius(
    points: DataFrame, lat: float, lng: float, radius_m: float
) -> DataFrame:
    """Filter to points with valid coordinates within `radius_m` of a position and add `distance_m`.

    The circle's bounding box is constant-folded, so the scan skips row groups outside it.
    """
    if not (-90 <= lat <= 90 and -180 <= lng <= 180):
        raise ValueError(f"Not a position on the globe: {lat}, {lng}")
    lat_radius_sql = geo.latitude_radius_sql(radius_m)
    lat_radius = expr(lat_radius_sql)
    lng_radius = expr(geo.longitude_radius_sql(lat, lat_radius_sql))
    latitude, longitude = map(col, geo.POINT_COLUMNS)
    west, east = lng - lng_radius, lng + lng_radius
    in_box = latitude.between(lat - lat_radius, lat + lat_radius) & (
        longitude.between(west, east)
        | (longitude >= west + 360)
        | (longitude <= east - 360)
    )
    return (
        points.filter(geo.has_valid_coordinates() & in_box)
        .withColumn("distance_m", geo.distance_m(lat, lng, *geo.POINT_COLUMNS))
        .filter(col("distance_m") <= radius_m)
    )


def radius_join(points: DataFrame, centres: DataFrame, radius_m: float) -> DataFrame:
    """Return each centre and point pair within `radius_m` exactly once, with its `distance_m`.

    Both sides must have valid coordinates. Pre-aggregate rows per point and deduplicate centres, so
    that the cost scales with the number of distinct positions rather than the number of rows.
    """
    join_inputs = _with_grid_cells(
        materialise_if_large(points),
        materialise_if_large(centres),
        Grid(2 * radius_m),
        radius_m,
    )
    return _with_distance(
        fan_out_join(*join_inputs, ["cell"], _is_within_radius(radius_m))
    )


def varying_radius_join(
    points: DataFrame, centres: DataFrame, radius_col: str
) -> DataFrame:
    """Like `radius_join`, but read each centre's radius in metres from `radius_col`."""
    capped_radius = f"least({radius_col}, {180 * geo.METRES_PER_DEGREE}d)"
    relative_radius = (
        f"greatest({capped_radius} / {FINEST_CELL_M * MAX_RADIUS_CELLS}, 1)"
    )
    centres = centres.selectExpr(
        "*", f"int(ceil(log({LEVEL_FACTOR}, {relative_radius}))) AS _level"
    )
    points = materialise_if_large(points).withColumn(
        "_level", explode(distinct_levels(centres, "_level"))
    )
    grid = Grid(f"{FINEST_CELL_M} * pow({LEVEL_FACTOR}, _level)")
    join_inputs = _with_grid_cells(points, centres, grid, radius_col)
    return _with_distance(
        fan_out_join(*join_inputs, ["cell", "_level"], _is_within_radius(radius_col))
    )


def radius_anti_join(
    points: DataFrame, centres: DataFrame, radius_m: float
) -> DataFrame:
    """Return the points that have no centre within `radius_m`."""
    join_inputs = _with_grid_cells(points, centres, Grid(2 * radius_m), radius_m)
    return skew_join(
        *join_inputs, ["cell"], "left_anti", _is_within_radius(radius_m)
    ).drop("cell")


def _with_grid_cells(
    points: DataFrame, centres: DataFrame, grid: Grid, radius_m: geo.Operand
) -> tuple[DataFrame, DataFrame]:
    lng_scale_sql = (
        "cos(radians(greatest(abs(centre_lat) - lat_reach, 0))) AS _lng_scale"
    )
    centre_cells = grid.cover(centres, radius_m).selectExpr("*", lng_scale_sql)
    return points.withColumn("cell", grid.cell()), centre_cells


def _is_within_radius(radius_m: geo.Operand) -> Column:
    """Build a predicate that tests whether a point is within `radius_m` of its centre.

    Cheap checks skip the exact distance for points outside the box or well inside the circle.
    """
    radius = geo.operand(radius_m)
    lat_delta = "abs(latitude - centre_lat)"
    lng_delta = geo.longitude_delta_sql("longitude", "centre_lng")
    # Scaled to the circle's widest parallel, planar distance is an upper bound on true distance.
    planar_sq_dist = f"pow({lat_delta}, 2) + pow({lng_delta} * _lng_scale, 2)"
    well_inside = f"{planar_sq_dist} < pow({radius} * {(1 - geo.MARGIN) / geo.METRES_PER_DEGREE}d, 2)"
    in_radius = (
        f"{geo.distance_sql(*geo.CENTRE_COLUMNS, *geo.POINT_COLUMNS)} <= {radius}"
    )
    in_box = f"{lat_delta} <= lat_reach AND {lng_delta} <= lng_reach"
    return expr(f"{in_box} AND ({well_inside} OR {in_radius})")


def _with_distance(pairs: DataFrame) -> DataFrame:
    cleaned_pairs = pairs.drop("_level", "cell", "lat_reach", "lng_reach", "_lng_scale")
    return cleaned_pairs.withColumn("distance_m", geo.distance_from_centre())
