"""Crime map layers: tiles, hexagons and sampled incidents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct, when

from streetledger.functions.geo import POINT_COLUMNS, has_valid_coordinates, map_tile
from streetledger.operators.hexagons import hex_centre, with_hex_cell
from streetledger.operators.sampling import sample_per_group
from streetledger.plans.periods import filter_recent
from streetledger.plans.streets import count_by_point
from streetledger.runtime.scratch import materialise_if_large

ZOOMS = (10, 13, 16)
MAX_TILE_LATITUDE = 85


def count_by_tile(
    crimes: DataFrame, as_of: date | None = None, zooms: Sequence[int] = ZOOMS
) -> DataFrame:
    """Return the last 12 months' crime count, distinct points and top category per web map tile."""
    in_bounds = (F.abs("latitude") <= MAX_TILE_LATITUDE) & (col("longitude") < 180)
    category_counts = materialise_if_large(
        count_by_point(filter_recent(crimes, as_of).filter(in_bounds), "category")
    )
    # Add a null-category row per point so that one aggregation counts both crimes and points.
    points = (
        category_counts.select(*POINT_COLUMNS)
        .distinct()
        .withColumn("total_crimes", lit(1))
    )
    combined_counts = category_counts.unionByName(points, allowMissingColumns=True)
    tiles = [struct(lit(zoom), *map_tile(zoom)) for zoom in zooms]
    tile_key = ["zoom", "tile_x", "tile_y"]
    is_point_count = col("category").isNull()
    count = col("votes")
    top_category = F.min(when(~is_point_count, struct(-count, "category")))
    return (
        combined_counts.select(
            inline(array(*tiles)).alias(*tile_key), "category", "total_crimes"
        )
        .groupBy(*tile_key, "category")
        .agg(F.sum("total_crimes").alias("votes"))
        .groupBy(*tile_key)
        .agg(
            F.sum(when(~is_point_count, count)).alias("total_crimes"),
            F.sum(when(is_point_count, count)).alias("points"),
            top_category["category"].alias("top_category"),
        )
    )


def count_by_hexagon(crimes: DataFrame, spacing_m: float = 500) -> DataFrame:
    """Count geolocated crimes and distinct points per hex cell and month, adding the cell's centre."""
    cells = with_hex_cell(count_by_point(crimes, "crime_month"), spacing_m)
    counts = cells.groupBy("hex_cell", "crime_month").agg(
        F.sum("total_crimes").alias("total_crimes"), F.count("*").alias("points")
    )
    latitude, longitude = hex_centre(col("hex_cell"))
    return counts.withColumns(
        {"centre_latitude": latitude, "centre_longitude": longitude}
    )


def sample_incidents(
    crimes: DataFrame, as_of: date | None = None, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` recent incidents per district, each with its sampling weight."""
    display_columns = [*POINT_COLUMNS, "category", "crime_month"]
    candidates = (
        filter_recent(crimes, as_of)
        .filter(has_valid_coordinates())
        .select("postcode_district", *display_columns)
    )
    weight = col("group_size") / least("group_size", lit(sample_size))
    return sample_per_group(candidates, "postcode_district", sample_size, seed).select(
        "postcode_district", "sample_no", *display_columns, weight.alias("weight")
    )
