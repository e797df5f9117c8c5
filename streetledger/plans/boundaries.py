"""Spatial joins of crimes to boundary polygons. Each distinct position is tested only once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by

from streetledger.defaults import BULK_DISTRICT
from streetledger.functions.geo import POINT_COLUMNS, has_valid_coordinates
from streetledger.operators.polygons import polygon_join
from streetledger.operators.skew import skew_join
from streetledger.runtime.scratch import materialise_if_large
from streetledger.sources.boundaries import parse_valid_boundaries


def _find_containing_boundaries(
    geocoded_crimes: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Pair each distinct position in `geocoded_crimes` with every boundary that contains it."""
    positions = materialise_if_large(geocoded_crimes.select(*POINT_COLUMNS).distinct())
    return polygon_join(positions, parse_valid_boundaries(boundaries), "boundary_id")


def join_crimes_to_boundaries(crimes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each row of `crimes` once per containing boundary, with its `boundary_id`."""
    geocoded_crimes = crimes.filter(has_valid_coordinates())
    boundary_lookup = materialise_if_large(
        _find_containing_boundaries(geocoded_crimes, boundaries).select(
            "boundary_id", *POINT_COLUMNS
        )
    )
    return skew_join(geocoded_crimes, boundary_lookup, POINT_COLUMNS).select(
        "boundary_id", *crimes.columns
    )


def assign_districts(crimes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assign bulk rows the district of the containing boundary with the lowest `boundary_id`.

    Matched rows are flagged as `assigned`. Ineligible rows pass through without a shuffle.
    """
    is_eligible = (col("postcode_district") == BULK_DISTRICT) & has_valid_coordinates()
    bulk_crimes = crimes.filter(is_eligible)
    first_district = min_by("postcode_district", "boundary_id").alias("drawn_district")
    district_lookup = materialise_if_large(
        _find_containing_boundaries(bulk_crimes, boundaries)
        .groupBy(*POINT_COLUMNS)
        .agg(first_district)
    )
    relabelled_crimes = skew_join(
        bulk_crimes, district_lookup, POINT_COLUMNS, "left"
    ).withColumns(
        {
            "assigned": col("drawn_district").isNotNull(),
            "postcode_district": coalesce("drawn_district", "postcode_district"),
        }
    )
    ineligible_crimes = crimes.filter(~is_eligible.eqNullSafe(True)).withColumn(
        "assigned", lit(False)
    )
    return ineligible_crimes.unionByName(relabelled_crimes.drop("drawn_district"))
