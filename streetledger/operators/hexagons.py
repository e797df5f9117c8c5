"""A global grid of hexagonal cells.

Each face of an icosahedron is subdivided into a triangular lattice, and a position maps to the
nearest lattice point. This gives hexagons everywhere except at the twelve vertices, with no seam at
the poles or the antimeridian. A lattice point has integer barycentric weights on up to three
vertices. Its cell id packs those vertices and weights, so both faces along an edge give the same id.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    cos,
    degrees,
    expr,
    floor,
    get,
    hypot,
    lit,
    radians,
    shiftleft,
    shiftright,
    sin,
    sort_array,
    struct,
    when,
)

from streetledger.functions.geo import EARTH_RADIUS_M
from streetledger.operators.frames import with_computed

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
ICOSAHEDRON_VERTICES = [
    vertex
    for a in (-1.0, 1.0)
    for b in (-_GOLDEN_RATIO, _GOLDEN_RATIO)
    for vertex in ((0.0, a, b), (a, b, 0.0), (b, 0.0, a))
]

# The cosine of the angle between adjacent vertices.
_EDGE_COSINE = 1 / math.sqrt(5)

# A cell id has three parts, each with 4 bits for the vertex index and 16 for its weight.
_SHARE_BITS = 16
_PART_BITS = 20


def lattice_steps(spacing_m: float) -> int:
    """Return the number of edge subdivisions that puts cell centres about `spacing_m` apart."""
    edge_m = math.acos(_EDGE_COSINE) * EARTH_RADIUS_M
    min_spacing_m = math.ceil(edge_m / (2**_SHARE_BITS - 1))
    if spacing_m < min_spacing_m:
        raise ValueError(
            f"Cells must be at least {min_spacing_m} m apart, not {spacing_m}"
        )
    return math.ceil(edge_m / spacing_m)


def with_hex_cell(points: DataFrame, spacing_m: float) -> DataFrame:
    """Add the `hex_cell` id of each point with valid coordinates."""
    steps = lattice_steps(spacing_m)
    lat = radians("latitude")
    lng = radians("longitude")
    df = with_computed(
        points, _x=cos(lat) * cos(lng), _y=cos(lat) * sin(lng), _z=sin(lat)
    )
    df = with_computed(df, _face=_vertices_by_distance())
    df = with_computed(df, _mix=_barycentric_weights(_first_three("_face"), steps))
    df = with_computed(
        df, _parts=_round_barycentric_weights(_first_three("_mix"), steps)
    )
    cell = sum(
        shiftleft(part, i * _PART_BITS) for i, part in enumerate(_first_three("_parts"))
    )
    return df.select(*points.columns, cell.alias("hex_cell"))


def hex_centre(cell: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude of a cell's centre."""
    parts = [shiftright(cell, i * _PART_BITS) % 2**_PART_BITS for i in range(3)]

    def weighted_sum(axis: int) -> Column:
        coordinates = lit([vertex[axis] for vertex in ICOSAHEDRON_VERTICES])
        return sum(
            get(coordinates, shiftright(part, _SHARE_BITS).cast("int"))
            * (part % 2**_SHARE_BITS)
            for part in parts
        )

    x, y, z = map(weighted_sum, range(3))
    return degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))


def _first_three(array_col: str) -> list[Column]:
    return [col(array_col)[i] for i in range(3)]


def _vertices_by_distance() -> Column:
    """Sort the vertices nearest first. The first three define the face containing the point."""
    vertices = [
        expr(f"struct({x}d * _x + {y}d * _y + {z}d * _z AS dot, {index} AS corner)")
        for index, (x, y, z) in enumerate(ICOSAHEDRON_VERTICES)
    ]
    return sort_array(array(*vertices), asc=False)


def _barycentric_weights(face: list[Column], steps: int) -> Column:
    """Return the point's barycentric weights, scaled to sum to `steps`, largest remainder first.

    Each weight is split into an integer part (`whole`) and a fractional remainder (`rest`).
    """
    total = sum(vertex["dot"] for vertex in face)
    overlap = _EDGE_COSINE / (1 + 2 * _EDGE_COSINE)
    weights = []
    for vertex in face:
        weight = F.abs(vertex["dot"] / total - overlap) * (steps / (1 - 3 * overlap))
        remainder = (weight % 1).alias("rest")
        integer_part = floor(weight).alias("whole")
        weights.append(
            struct(remainder, integer_part, vertex["corner"].alias("corner"))
        )
    return sort_array(array(*weights), asc=False)


def _round_barycentric_weights(weights: list[Column], steps: int) -> Column:
    """Round the weights by the largest remainder method and pack each with its vertex index."""
    remaining_steps = steps - sum(weight["whole"] for weight in weights)
    parts = []
    for rank, weight in enumerate(weights):
        rounded = weight["whole"] + (remaining_steps > rank).cast("int")
        packed = shiftleft(weight["corner"], _SHARE_BITS) + rounded
        parts.append(when(rounded > 0, packed).otherwise(0))
    return sort_array(array(*parts))
