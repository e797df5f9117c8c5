"""A global grid of nearly square cells that turns a proximity search into an equi-join."""

import math
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from streetledger.functions import geo


class Grid:
    """A grid of latitude bands, each divided into cells at most `side_m` wide.

    Bands near a pole have fewer cells, so a circle covers a similar number of cells anywhere.
    """

    def __init__(self, side_m: geo.Operand):
        self._side = (
            f"(greatest({geo.operand(side_m)}, 0.1d) / {geo.METRES_PER_DEGREE}d)"
        )

    @classmethod
    def with_diameter(cls, diameter_m: float) -> Self:
        """Create a grid in which any two points in a cell are within `diameter_m` of each other."""
        if diameter_m < 1:
            raise ValueError(
                f"The distance must be at least one metre, not {diameter_m}"
            )
        return cls(diameter_m / math.sqrt(2) * (1 - geo.MARGIN))

    def cell(self) -> Column:
        """Return the cell id of each row's point, which must have valid coordinates."""
        band = self._band("latitude")
        num_cells = self._cells_in(band)
        # Keep the cell non-nullable. Otherwise a join on it would push a null check down to the
        # scan, which would compute the cell for every raw row.
        return expr(
            f"coalesce({_cell_id_sql(band, _longitude_index_sql('longitude', num_cells), num_cells)}, 0)"
        )

    def cover(self, centres: DataFrame, radius_m: geo.Operand) -> DataFrame:
        """Return one row per centre and `cell` that its circle may intersect.

        A negative radius yields no rows. `lat_reach` and `lng_reach` give the circle's extent in
        degrees.
        """
        south = self._band("greatest(centre_lat - lat_reach, -90)")
        north = self._band("least(centre_lat + lat_reach, 90)")
        west = _longitude_index_sql("centre_lng - lng_reach", "_width")
        east = f"least({_longitude_index_sql('centre_lng + lng_reach', '_width')}, {west} + _width - 1)"
        return (
            centres.filter(f"{geo.operand(radius_m)} >= 0")
            .selectExpr("*", f"{geo.latitude_radius_sql(radius_m)} AS lat_reach")
            .selectExpr(
                "*",
                f"{geo.longitude_radius_sql('centre_lat', 'lat_reach')} AS lng_reach",
            )
            .selectExpr("*", f"explode(sequence({south}, {north})) AS _band")
            .selectExpr("*", f"{self._cells_in('_band')} AS _width")
            .selectExpr("*", f"explode(sequence({west}, {east})) AS _position")
            .selectExpr("*", f"{_cell_id_sql('_band', '_position', '_width')} AS cell")
            .drop("_band", "_width", "_position")
        )

    @staticmethod
    def block(cell: Column) -> Column:
        """Return the id of the block of at most 1024 by 1024 cells that contains `cell`."""
        return cell.bitwiseAND(~(1023 << 32 | 1023))

    def _band(self, lat: str) -> str:
        return f"floor({lat} / {self._side})"

    def _cells_in(self, band: str) -> str:
        widest_parallel = f"greatest({band}, -{band} - 1) * {self._side}"
        return (
            f"greatest(ceil(360 * cos(radians({widest_parallel})) / {self._side}), 1)"
        )


def _longitude_index_sql(lng: str, num_cells: str) -> str:
    return f"floor(({lng} + 180) / 360 * {num_cells})"


def _cell_id_sql(band: str, lng_index: str, num_cells: str) -> str:
    """Build the SQL for a cell id. Out-of-range longitude indices wrap across the antimeridian."""
    return f"shiftleft({band}, 32) + pmod({lng_index}, {num_cells})"
