"""Geospatial expressions. Coordinates are in degrees and distances in metres.

Formulas are built as SQL strings so the DataFrame operators and the catalog's SQL function can
share them. Operands can be column names, SQL expressions or numbers.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Column names that spatial operators expect for a point and a search centre.
POINT_COLUMNS = ("latitude", "longitude")
CENTRE_COLUMNS = ("centre_lat", "centre_lng")

# Tolerance that keeps prefilters conservative, so the exact distance decides borderline cases.
MARGIN = 1e-6

Operand = str | float


def operand(value: Operand) -> str:
    """Format a number or SQL expression as a parenthesised SQL operand."""
    return f"({value})" if isinstance(value, str) else f"({float(value)!r}d)"


def has_valid_coordinates() -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return expr(
        "latitude >= -90 AND latitude <= 90 AND longitude >= -180 AND longitude <= 180"
    )


def _haversine_sql(lat_delta: str, lng_delta: str, lat_a: str, lat_b: str) -> str:
    # `least` skips nulls, so the cap of 1 must also be null when a coordinate is missing.
    return f"""{2 * EARTH_RADIUS_M}d * asin(sqrt(least(
        pow(sin(radians({lat_delta}) / 2), 2)
            + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_delta}) / 2), 2),
        nvl2(({lat_delta}) + ({lng_delta}), 1d, NULL))))"""


def distance_sql(lat_a: Operand, lng_a: Operand, lat_b: Operand, lng_b: Operand) -> str:
    """Build SQL for the haversine great-circle distance, which is null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = map(operand, (lat_a, lng_a, lat_b, lng_b))
    return _haversine_sql(f"{lat_b} - {lat_a}", f"{lng_b} - {lng_a}", lat_a, lat_b)


def distance_m(
    lat_a: Operand, lng_a: Operand, lat_b: Operand, lng_b: Operand
) -> Column:
    """Return `distance_sql` as a column expression."""
    return expr(distance_sql(lat_a, lng_a, lat_b, lng_b))


def distance_from_centre() -> Column:
    """Return the distance between a row's search centre and its point."""
    return distance_m(*CENTRE_COLUMNS, *POINT_COLUMNS)


def longitude_delta_sql(lng_a: str, lng_b: str) -> str:
    """Build SQL for the smallest angle between two longitudes, in degrees."""
    return f"(180 - abs(180 - abs({lng_a} - {lng_b})))"


def bounding_box() -> Column:
    """Aggregate a group's points into a `box` struct of south, north, west and east bounds."""
    return expr("""struct(min(latitude) AS south, max(latitude) AS north,
                  min(longitude) AS west, max(longitude) AS east) AS box""")


def distance_to_box() -> Column:
    """Return a lower bound on the distance from a row's centre to any point in its `box`."""
    lat_delta = "greatest(box.south - centre_lat, centre_lat - box.north, 0)"
    to_west, to_east = (
        longitude_delta_sql("centre_lng", side) for side in ("box.west", "box.east")
    )
    lng_delta = f"if(centre_lng < box.west OR centre_lng > box.east, least({to_west}, {to_east}), 0)"
    distance = _haversine_sql(
        lat_delta, lng_delta, "centre_lat", "greatest(abs(box.south), abs(box.north))"
    )
    return expr(f"{distance} * {1 - MARGIN}d - {MARGIN}d")


def latitude_radius_sql(radius_m: Operand) -> str:
    """Build SQL for an upper bound on a circle's radius in degrees of latitude."""
    return f"(({operand(radius_m)} + {MARGIN}d) * {(1 + MARGIN) / METRES_PER_DEGREE}d)"


def longitude_radius_sql(lat: Operand, lat_radius: str) -> str:
    """Build SQL for a circle's radius in degrees of longitude, or 180 if it contains a pole."""
    ratio = f"sin(radians({lat_radius})) / cos(radians({operand(lat)}))"
    return f"if(abs({operand(lat)}) + {lat_radius} < 90, degrees(asin(least({ratio}, 1))), 180)"


def map_tile(zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing a row's point."""
    x = f"(longitude + 180) / 360 * {2**zoom}"
    y = f"(1 - asinh(tan(radians(latitude))) / pi()) / 2 * {2**zoom}"
    return expr(f"int(floor({x}))"), expr(f"int(floor({y}))")
